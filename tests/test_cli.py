"""Test the CLI commands in the order an operator would first run them."""

from __future__ import annotations

import json

import pytest

from tests.builders import at, forecast, symbol, table, write
from tickcast.cli import COMMANDS, main


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and f"tickcast {command}" in capsys.readouterr().out
