"""Fields of landed replies and the history of the listing, on made-up rows."""

import datetime
import json

from tickerlake.operators.inventory import field_inventory
from tickerlake.plans.listing_history import apply_listing, history_of_files
from tickerlake.schemas import PAYLOAD_SCHEMA
from tickerlake.sources.store import TableStore


def test_every_field_is_listed(spark):
    first, second = datetime.datetime(2024, 1, 1), datetime.datetime(2024, 2, 1)
    bodies = [
        ('{"a": 1, "a": "x", "T": {"2024-01-02": {"p": null}, "2024-99-99": 2}}', second), ('{"a": true, "b": [1, {"c": 2.5}, []]}', first),
        ("[1]", first), ("<html>", first), ('{"a": ', first), (None, first), ('{"a": NaN}', first), ("{}", first),
    ]
    rows = [(n, "A", body, None, at) for n, (body, at) in enumerate(bodies)]
    got = {r.path: tuple(r)[1:] for r in field_inventory(spark.createDataFrame([*rows, rows[0]], PAYLOAD_SCHEMA)).collect()}
    assert got == {
        "a": (2, "boolean,text", first, second), "T": (1, "object", second, second), "T > <date>": (1, "number,object", second, second),
        "T > <date> > p": (1, "null", second, second), "b": (1, "array", first, first), "b > []": (1, "array,number,object", first, first), "b > [] > c": (1, "number", first, first),
    }


def test_inventory_of_all_replies(spark, odd):
    payloads = spark.read.parquet(f"{odd}/price_payloads.parquet")
    paths = {}
    for body in {r.fetch_id: r.body for r in payloads.collect()}.values():
        try:
            found = json.loads(body or "")
        except ValueError:
            continue
        for key in found if isinstance(found, dict) else ():
            paths[key] = paths.get(key, 0) + 1
    got = {r.path: r.replies for r in field_inventory(payloads).collect()}
    assert paths and {p: n for p, n in got.items() if " > " not in p} == paths


def test_history_follows_the_files(spark):
    files = {
        "2020-12-31": [("A", "one"), ("B", None), ("C", "x")], "2021-12-31": [("A", "One"), ("B", None)],
        "2022-12-31": [("A", "one"), ("B", None), ("C", "x")], "2023-12-31": [("A", "one"), ("D", "new")],
    }
    schema = "file_day DATE, symbol STRING, name STRING, exchange STRING, asset_type STRING, status STRING"
    rows = [(datetime.date.fromisoformat(d), s, n, "NYSE", None, "Active") for d, own in files.items() for s, n in own]
    table, store = spark.createDataFrame(rows, schema), TableStore.fresh(spark, "history")
    for day in (*files, "2023-12-31"):
        history = apply_listing(store, table.where(f"file_day = '{day}'"), day)
    got = sorted(((r.symbol, r.name, str(r.valid_from)[:4], str(r.valid_to)[:4]) for r in history.collect()), key=str)
    assert got == [
        ("A", "One", "2021", "2022"), ("A", "one", "2020", "2021"), ("A", "one", "2022", "None"), ("B", None, "2020", "2023"),
        ("C", "x", "2020", "2021"), ("C", "x", "2022", "2023"), ("D", "new", "2023", "None"),
    ]
    assert sorted(map(tuple, history_of_files(table).collect()), key=str) == sorted(map(tuple, history.collect()), key=str)
