"""Phrases and notice templates for licence detection."""

from __future__ import annotations

# (label, licence name) pairs, matched as consecutive words anywhere in the text.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

# (label, template) pairs, using distinctive sentences from the standard notices of common licences.
TEMPLATES = (
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("cc-by", "licensed under a Creative Commons Attribution License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("epl", "made available under the terms of the Eclipse Public License"),
    ("gfdl", "under the terms of the GNU Free Documentation License"),
    ("gpl", "licensed under the GNU General Public License"),
    (
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# (variant, base licence) pairs, where the variant's notice contains all the words of the base licence's notice.
VARIANTS = (
    ("agpl", "gpl"),
    ("cc-by-nc", "cc-by"),
    ("cc-by-sa", "cc-by"),
    ("lgpl", "gpl"),
)
