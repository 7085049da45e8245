"""Test tables with the edge cases that jobs are most likely to get wrong. All added rows are synthetic."""

import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import DATASETS, INF, NAN, to_raw_rows, make_trip

_FIRST_ID = 2**40
_FILES_PER_TABLE = 3

_EDGE_CASE_TRIPS = [
    {},
    make_trip(None),
    make_trip(total_amount=NAN, extra=NAN),
    make_trip(total_amount=None, extra=None),
    make_trip(extra=0.0),
    make_trip(extra=-0.0),
    make_trip(store_and_fwd_flag="n"),
    make_trip(store_and_fwd_flag=""),
    make_trip(trip_distance=INF),
    make_trip(minutes=0),
    make_trip(minutes=0, trip_distance=0.0),
    make_trip(minutes=0, trip_distance=-0.5),
    make_trip(minutes=-5),
    make_trip(minutes=24 * 60),
    make_trip(minutes=0.6, trip_distance=1.0),
    make_trip(pickup_location_id=None, dropoff_location_id=5),
    make_trip(pickup_location_id=5, dropoff_location_id=None),
    make_trip(pickup_location_id=-7, vendor_id=None),
    make_trip(total_amount=10.0000004),
    make_trip("2023-03-12 02:30", minutes=45),
    make_trip("2022-11-06 01:30", minutes=45),
    make_trip("2022-12-31 23:59:59.999999"),
    make_trip("1969-12-31 23:59:59.500000"),
    make_trip("1990-01-01 12:00", total_amount=0.3),
    make_trip("1990-01-02 12:00", total_amount=0.1),
    make_trip("1990-01-02 13:00", total_amount=0.2),
    make_trip("1990-01-03 12:00", total_amount=NAN),
]

_EDGE_CASE_TIMES = [
    "2018-02-29",
    "2020-02-29",
    "2018-03-11 02:30:00",
    "2018-11-01 24:00:00",
    "2018-11-01 23:59:60",
    "2018-11-01 10:00",
    "2018-11-01 10:00:00.",
    "2018-11-01 10:00:00.1234567",
    "2018-11-01 10:00:00Z",
    "2018-11-01 10:00:00\n",
    "2018-11-01  10:00:00",
    "\t2018-11-01",
    "\t",
    "2018-1-1",
    "0000-01-01",
    "２０１８-11-01",
]

_EDGE_CASE_PAYLOADS = [
    "{}",
    ' {"vendor_id": 1} ',
    '{"vendor_id": 1} and more',
    '{"vendor_id": 1}, {"vendor_id": 2}',
    '{"vendor_id": 1}]',
    '[{"vendor_id": 1}]',
    "{'vendor_id': 1}",
    '{"vendor_id": 1.0}',
    '{"vendor_id": 32768}',
    '{"vendor_id": true}',
    '{"VENDOR_ID": "ignored", "meter": {"fare_amount": "ignored", "a": 1, "a": 2}}',
    '{"fare_amount": 12, "extra": 1e-2, "tip_amount": 123456789012345678901234567890}',
    '{"fare_amount": "12"}',
    '{"fare_amount": "NaN"}',
    '{"fare_amount": NaN}',
    '{"fare_amount": ""}',
    '{"fare_amount": [1], "extra": 1',
    '{"fare_amount": {"a": [1]}, "extra": 1}',
    '{"vendor_id": 1,}',
    '{"note": "raw\nline break"}',
    '{"_seal": {}, "error": 1, "pair": 2, "store_and_fwd_flag": null}',
    '{"store_and_fwd_flag": ""}',
    '{"pickup_datetime": 5}',
    '""',
    '"text"',
    "7",
    '{"store_and_fwd_flag": 1}',
    '{"store_and_fwd_flag": "🚕"}',
    '{"pickup_datetime": "2023-07-01"}',
    '{"pickup_datetime": "2023-07-01T10:00:00"}',
    '{"pickup_datetime": "2023-06-31 10:00:00", "total_amount": 5}',
    json.dumps(
        {
            "pickup_datetime": "2023-07-01 23:00:00",
            "total_amount": 7,
            "vendor_id": "not needed to close",
        }
    ),
    json.dumps({"pickup_datetime": "2023-07-02 00:00:00", "total_amount": -7.5}),
]


def write_edge_case_tables(
    source_dir: str, target_dir: Path, infinite_distances: bool = True
) -> None:
    """Copy every dataset with its edge-case rows added, in random order and split across several files."""
    for name in DATASETS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist() + _EDGE_CASE_BUILDERS.get(name, list)()
        rows = [
            row for row in rows if infinite_distances or row.get("trip_distance") != INF
        ]
        random.Random(0).shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(_FILES_PER_TABLE):
            pq.write_table(
                pa.Table.from_pylist(rows[part::_FILES_PER_TABLE], table.schema),
                table_dir / f"{part}.parquet",
            )


def _trips() -> list[dict]:
    hot_key_rows = [
        make_trip("2022-08-03 09:00", total_amount=-12.5 if n % 3 else 12.5)
        for n in range(1300)
    ]
    return [
        row | {"trip_id": _FIRST_ID + 7 * n}
        for n, row in enumerate(_EDGE_CASE_TRIPS + hot_key_rows)
    ] + [make_trip(trip_id=-1)]


def _raw_trips() -> list[dict]:
    a = make_trip("2023-04-03 08:00")
    b = make_trip("2023-04-03 09:00")
    duplicate_rows_by_file = {
        201: [a, a, b],
        202: [a, b, b],
        203: [b, a, a],
        204: [a, b, a],
    }
    file_rows = [
        row | {"file_id": file_id}
        for file_id, rows in duplicate_rows_by_file.items()
        for row in rows
    ]
    return to_raw_rows(
        [
            row | {"file_id": 101}
            for row in _EDGE_CASE_TRIPS + [make_trip("2023-03-03 09:00")] * 650
        ]
        + file_rows
    )


def _legacy_trips() -> list[dict]:
    rows = [{"tpep_pickup_datetime": text} for text in _EDGE_CASE_TIMES]
    rows += [{"store_and_fwd_flag": flag} for flag in ("  ", "N\t", "🚕", "🚕 ")]
    rows += [
        {"ratecodeid": code} for code in (INF, -32768.4, -32768.5, 0.49999999999999994)
    ]
    rows += [
        {"pulocationid": 2**31},
        {"vendorid": 2**15, "tpep_dropoff_datetime": "both misfit"},
    ]
    return [row | {"record_no": _FIRST_ID + n} for n, row in enumerate(rows)]


def _trip_changes() -> list[dict]:
    noon = datetime(2023, 5, 1, 12)
    one_pm = datetime(2023, 5, 1, 13)
    rows = [
        {"trip_id": _FIRST_ID, "op": "DELETE", "changed_at": noon},
        {"trip_id": _FIRST_ID, "op": "delete ", "changed_at": noon},
        {"trip_id": _FIRST_ID + 7, "op": "delete", "changed_at": noon},
        make_trip(
            "1999-01-01 10:00",
            trip_id=_FIRST_ID + 7,
            op="upsert",
            changed_at=noon,
            extra=NAN,
        ),
        make_trip(None, trip_id=_FIRST_ID + 14, op="upsert", changed_at=one_pm),
        {"trip_id": _FIRST_ID + 14, "op": "delete", "changed_at": noon},
        {
            "trip_id": _FIRST_ID
            + 7 * _EDGE_CASE_TRIPS.index(make_trip("1969-12-31 23:59:59.5")),
            "op": "delete",
            "changed_at": one_pm,
        },
        *(
            make_trip(trip_id=-5, op="upsert", changed_at=noon, total_amount=float(n))
            for n in range(60)
        ),
    ]
    return [row | {"change_id": _FIRST_ID + n} for n, row in enumerate(rows)]


def _trip_messages() -> list[dict]:
    cutoff_time = datetime(2023, 7, 2, 6)
    rows = [
        {"message_id": _FIRST_ID + n, "received_at": cutoff_time, "payload": payload}
        for n, payload in enumerate(_EDGE_CASE_PAYLOADS)
    ]
    return rows + [rows[-1]] * 110


_EDGE_CASE_BUILDERS = {
    "trips": _trips,
    "raw_trips": _raw_trips,
    "legacy_trips": _legacy_trips,
    "trip_changes": _trip_changes,
    "trip_messages": _trip_messages,
}
