"""Reply documents from a folder; their contents are made up for the test."""

from tickerlake.sources.documents import load_reply_documents
from tickerlake.sources.store import TableStore


def test_documents_are_added_once(spark, tmp_path):
    store = TableStore.fresh(spark, "test-documents")
    bodies = {(1, "A"): '{"a": 1}\n\r\n {"b"', (2, "br.k/ é"): "", (3, "a"): "﻿<html> x y "}

    def land(keys):
        for (i, ticker), name in keys.items():
            (tmp_path / name).write_bytes(bodies[i, ticker].encode())
        return {(r.fetch_id, r.ticker): r.body for r in load_reply_documents(store, str(tmp_path)).collect()}

    assert land({}) == {}
    first = {(1, "A"): "1_A.json", (2, "br.k/ é"): "2_br.k%2F+%C3%A9.json"}
    assert land(first) == {k: bodies[k] for k in first}
    assert land({(3, "a"): "3_a.json"}) == bodies
    assert land({}) == bodies
    assert load_reply_documents(store, str(tmp_path)).count() == 3
