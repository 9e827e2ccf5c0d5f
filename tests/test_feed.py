"""Tests for feed parsing and ingestion. All frames are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import json
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    ABSENT,
    at,
    dec,
    make_frame,
    make_symbols_df,
    table,
    make_tick,
    make_ticker,
)
from tests.comparison import assert_same_rows, get_input_files, collect_rows
from tickcast import schemas
from tickcast.functions import json_text
from tickcast.operators import feed
from tickcast.plans.ingest import backfill
from tickcast.sources.keyed import load
from tickcast.sources.landing import write_frames, read_frames

GOOD = json.dumps(make_ticker("A"))


def validate_payloads(*payloads):
    frames = table(
        schemas.FRAMES_SCHEMA,
        [make_frame(index, payload) for index, payload in enumerate(payloads)],
    )
    return feed.validate_tickers(frames, make_symbols_df("A", "12"))


def test_keys_differing_only_by_case_map_to_separate_columns(spark):
    values = {
        "price_change": "0.25",
        "price_change_percent": "2.5",
        "high": "3",
        "low": "1",
        "volume": "100",
    }
    expected = make_tick(
        "A",
        at(seconds=-1.001),
        "1.5",
        **{name: dec(value) for name, value in values.items()},
    )
    assert collect_rows(
        feed.deduplicate_ticks(
            validate_payloads([make_ticker("A", at(seconds=-1.001))])
        )
    ) == [expected | {"ingest_ts": at()}]


def test_payload_must_be_single_strict_json_array(spark):
    payloads = [
        GOOD,
        f"[{GOOD}",
        f"[{GOOD}] x",
        f"[{GOOD}]]",
        f"[{GOOD}],0]",
        f"[{GOOD}][]",
        f"[{GOOD},]",
    ]
    payloads += [
        f"[{GOOD},NaN]",
        f"[{GOOD},01]",
        f"[{GOOD}] // note",
        f"[[{GOOD}]]",
        json.dumps([GOOD]),
    ]
    payloads += [
        json.dumps(f"[{GOOD}]"),
        f"[{GOOD}]".replace('"', "'"),
        f'{{"data":[{GOOD}]}}',
        "",
        None,
    ]
    assert validate_payloads(*payloads).count() == 0
    assert validate_payloads(f" \n[ {GOOD} ]\t").count() == 1


def test_invalid_element_does_not_affect_other_elements(spark):
    payload = f'[5,{GOOD},null,{{"x":1,"x":2}},{{"s":"A","c":1e999}},[],{GOOD}]'
    assert [
        row["element_index"]
        for row in collect_rows(feed.get_valid_tickers(validate_payloads(payload)))
    ] == [1, 6]


def test_element_exceeding_parser_limits_is_validated_independently(spark):
    oversized_values = [
        "9" * 1001,
        '{"%s":1}' % ("k" * 50_001),
        "[" * 5000 + "]" * 5000,
    ]
    payloads = [
        f'[{GOOD},{value},{GOOD[:-1]},"extra":{value}}}]' for value in oversized_values
    ]
    oversized_price_json = GOOD.replace('"1.5"', oversized_values[0])
    tickers = validate_payloads(
        *payloads,
        f"[{oversized_price_json},{json.dumps(make_ticker(12))}]",
        f"[{GOOD},{oversized_values[2]}] x",
    )
    valid_keys = [
        (row["frame_id"], row["element_index"])
        for row in collect_rows(feed.get_valid_tickers(tickers))
    ]
    assert sorted(valid_keys) == [
        (frame_id, index) for frame_id in range(3) for index in (0, 2)
    ]
    assert [
        (row["bad_field"], row["content"])
        for row in collect_rows(feed.get_rejected_tickers(tickers))
    ] == [("c", oversized_price_json)]


def test_duplicate_key_uses_last_value_without_changing_session_config(spark):
    assert validate_payloads(f'[{GOOD[:-1]},"\\u0063":"7"}}]').first().price == 7
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_quoted_and_unquoted_numbers_parse_identically(spark):
    volumes = {
        "9.445892674326212345678e13": "94458926743262.12345678",
        "0.000000004" + "9" * 40: "0",
        "5.0": "5",
    }
    literals = [template % number for number in volumes for template in ("%s", '"%s"')]
    volume_df = validate_payloads(
        *("[" + GOOD.replace('"100"', literal) + "]" for literal in literals)
    ).orderBy("frame_id")
    assert [row.volume for row in volume_df.collect()] == [
        dec(value) for value in volumes.values() for _ in range(2)
    ]
    event_time_df = validate_payloads(
        [make_ticker("A", E=1706486400000.0)], [make_ticker("A", E="1706486400000.0")]
    )
    assert [row.bad_field for row in event_time_df.collect()] == ["E", "E"]


@settings(max_examples=2000)
@given(
    st.lists(
        st.sampled_from(
            [*"[]{}:, ", '"a"', '"a":', '{"b":[', "]}", "1", "-0.5e3", "01", "null"]
        ),
        max_size=9,
    )
)
def test_split_json_matches_json_loads(fragments):
    for text in (
        "".join(fragments),
        f"[{''.join(fragments)}]",
        f"[{','.join(fragments)}]",
    ):
        try:
            value = json.loads(text)
        except ValueError:
            assert json_text.split_json(text) is None
        else:
            parts = [json.loads(part) for part in json_text.split_json(text)]
            assert value in (
                parts,
                dict(zip(map(str, parts[::2]), parts[1::2])),
            ) or not isinstance(value, (list, dict))


def test_corrupt_landing_record_is_quarantined_once(store):
    write_frames(
        table(schemas.FRAMES_SCHEMA, [make_frame(1, [make_ticker("A")])]),
        store.path("landing"),
    )
    corrupt_lines = [
        '{"frame_id": 2, "received_at": "2024-01-29T00:00:00", "payload": "[',
        f"[{GOOD}]",
        '{"frame_id": 3}',
    ]
    Path(store.path("landing"), "torn.json").write_text("\n\n".join(corrupt_lines))
    inserted_counts = [
        backfill(
            store.path("landing"), make_symbols_df("A"), store.ticks, store.rejects
        ).count()
        for _ in range(2)
    ]
    assert inserted_counts == [1, 0] and sorted(
        row.content for row in store.rejects.read().collect()
    ) == sorted(corrupt_lines)


def test_symbols_must_be_strings_that_match_exactly(spark):
    assert (
        validate_payloads(
            [make_ticker(name) for name in ("a", " A", "Á", 12, None, ABSENT, ["A"])]
        ).count()
        == 0
    )


def test_unquoted_numbers_preserve_precision(spark):
    payload = "[" + GOOD.replace('"100"', "94458926743262.12345678") + "]"
    assert validate_payloads(payload).first().volume == dec("94458926743262.12345678")


def test_rejected_ticker_records_first_invalid_field_and_raw_content(spark):
    tickers = [
        make_ticker("A", v=ABSENT),
        make_ticker("A", P="100000", v=None),
        make_ticker("A", price="NaN", E=1.5),
    ]
    rejected = collect_rows(
        feed.get_rejected_tickers(validate_payloads(tickers)).orderBy("element_index")
    )
    assert [row["bad_field"] for row in rejected] == ["v", "P", "E"]
    assert [json.loads(row["content"]) for row in rejected] == tickers


def test_frames_round_trip_through_landing_zone(spark, tmp_path):
    payloads = [None, "", 'line\nbreak\r\t"quoted" \\ 📈']
    frames = [
        make_frame(index, payload, at(microseconds=index))
        for index, payload in enumerate(payloads)
    ]
    write_frames(table(schemas.FRAMES_SCHEMA, frames), str(tmp_path))
    assert_same_rows(collect_rows(read_frames(spark, str(tmp_path))), frames)


def test_backfill_keeps_first_write_and_is_idempotent(store):
    load(store.ticks, table(schemas.TICKS_SCHEMA, [make_tick("A", at(), "1")]))
    late_event_time = at(days=-3)
    frames = [
        make_frame(9, [make_ticker("A", late_event_time, "4")]),
        make_frame(
            2, [make_ticker("A", at(), "2"), make_ticker("A", late_event_time, "5")]
        ),
    ]
    frames.append(
        make_frame(
            3, [make_ticker("A", late_event_time, "3"), make_ticker("A", price="")]
        )
    )
    write_frames(table(schemas.FRAMES_SCHEMA, frames * 2), store.path("landing"))

    inserted_df = backfill(
        store.path("landing"), make_symbols_df("A"), store.ticks, store.rejects
    )
    assert [(row.event_time, row.price) for row in inserted_df.collect()] == [
        (late_event_time, 5)
    ]
    files_before = get_input_files(store.ticks), get_input_files(store.rejects)

    assert (
        backfill(
            store.path("landing"), make_symbols_df("A"), store.ticks, store.rejects
        ).count()
        == 0
    )
    assert (
        get_input_files(store.ticks),
        get_input_files(store.rejects),
    ) == files_before
    assert sorted(row.price for row in store.ticks.read().collect()) == [1, 5]
    assert store.rejects.read().count() == 1
