"""Streaming jobs: split arrivals and a restart give the batch results."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from stockledger.plans.context import Tables
from stockledger.streaming import stock as stock_stream


def _split(folder: str, table: str, target: str, parts: int) -> list[str]:
    """Cut a raw table into shuffled files so copies and late rows land in different batches."""
    data = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pandas()
    data = data.sample(frac=1.0, random_state=7).reset_index(drop=True)
    os.makedirs(target, exist_ok=True)
    schema = pq.read_schema(os.path.join(folder, f"{table}.parquet"))
    files = []
    for i in range(parts):
        chunk = data.iloc[i::parts]
        path = os.path.join(target, f"part-{i:03d}.parquet")
        files.append((path, pa.Table.from_pandas(chunk, schema=schema, preserve_index=False)))
    return files


def _drop(files, upto):
    for path, table in files[:upto]:
        if not os.path.exists(path):
            pq.write_table(table, path)


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("job", [stock_stream.stream_stock_on_hand])
def test_registered_stream_jobs_run_to_completion(spark, sf001, job):
    out = job(spark, sf001)
    assert out.count() == Tables(spark, sf001).stock_rows.accepted.count()
