"""Tests that bundling and unbundling preserve every row and its key."""

from __future__ import annotations

import pyarrow as pa
import pytest

from textgate.kernels import blocks


@pytest.mark.parametrize("gathered", [100, 10**6])
def test_round_trip_preserves_rows_and_keys(monkeypatch, gathered):
    monkeypatch.setattr(blocks, "BUNDLED_BYTES", gathered)
    rows = [
        {"key": n % 3 or None, "doc": n, "value": bytes(n % 5) or None}
        for n in range(200)
    ]
    batches = pa.Table.from_pylist(rows).to_batches(7)
    bundles = pa.Table.from_batches(blocks.bundle(batches, ["key"]))
    actual = [
        {"key": bundle["key"][0].as_py()} | row
        for bundle in bundles.to_batches(1)
        for row in pa.Table.from_batches(blocks.unbundle([bundle])).to_pylist()
    ]
    assert sorted(actual, key=lambda row: row["doc"]) == rows
    assert (len(bundles) == 3) == (gathered == 10**6)


def test_empty_batch_yields_no_bundles():
    empty_batch = pa.record_batch({"key": [1], "doc": [1]}).slice(0, 0)
    assert not list(blocks.bundle([empty_batch], ["key"]))
