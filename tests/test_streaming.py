from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from conftest import assert_frames_match
from tickframe.plans import features as fp
from tickframe.plans import market
from tickframe.sources.tables import read_table
from tickframe.streaming import ticks as st


def landed_in_parts(spark, tables_dir, name, order, parts, first=None, folder=None):
    """Copy a table into ``parts`` files cut by ``order``, as a landing folder would hold it.

    ``first`` limits the copy to the first files, so a test can land the rest later.
    """
    folder = folder or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).sort_by(order)
    size = -(-table.num_rows // parts)
    for k in range(parts if first is None else first):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(k * size, size), path)
            # A file stream takes files in modification-time order: land them in seq order.
            stamp = 1_700_000_000 + 10 * k
            os.utime(path, (stamp, stamp))
    return folder


def staged(spark, folder, name):
    return st.table_stream(spark, folder, name, file_glob="part-*", files_per_trigger=1)


@pytest.fixture(scope="module")
def small(odd):
    return odd


def test_dedup_stream_equals_batch_across_restart(spark, small, tmp_path):
    out = str(tmp_path / "dedup")
    # The first run sees the first part only; the restart picks up the parts landed since.
    folder = landed_in_parts(spark, small, "market_ticks", "seq", 3, first=1)
    st.start_tick_dedup(staged(spark, folder, "market_ticks"), out)
    landed_in_parts(spark, small, "market_ticks", "seq", 3, folder=folder)
    store = st.start_tick_dedup(staged(spark, folder, "market_ticks"), out)
    got = st.stored_ticks(spark, store, "seq").toPandas()
    want = market.tick_store_dedup(spark, small).toPandas()
    assert_frames_match(got[want.columns], want, ["symbol", "fetched_at"])


def test_latest_prices_stream_equals_batch(spark, small, tmp_path):
    folder = landed_in_parts(spark, small, "market_ticks", "seq", 3)
    table = st.start_latest_prices(staged(spark, folder, "market_ticks"), str(tmp_path / "lp"))
    got = st.newest_batch_rows(spark.read.parquet(table)).select(*market.LATEST_COLUMNS).toPandas()
    want = market.latest_per_symbol(spark, small).toPandas()
    assert_frames_match(got, want, ["symbol"])


def test_feature_stream_equals_batch(spark, small, tmp_path):
    # Five batches, the last two after a restart.
    folder = landed_in_parts(spark, small, "market_ticks", "seq", 5, first=3)
    st.start_features(staged(spark, folder, "market_ticks"), str(tmp_path / "fs"))
    landed_in_parts(spark, small, "market_ticks", "seq", 5, folder=folder)
    table = st.start_features(staged(spark, folder, "market_ticks"), str(tmp_path / "fs"))
    got = st.current_features(spark.read.parquet(table)).select(*st.STREAM_FEATURE_COLUMNS)
    want = fp.feature_matrix(spark, small).select(*st.STREAM_FEATURE_COLUMNS)
    assert_frames_match(got.toPandas(), want.toPandas(), ["symbol", "fetched_at"],
                        rtol=1e-9, atol=1e-9)


def test_replayed_batch_completes_the_features(spark, small, tmp_path, monkeypatch):
    """A job that stops before it has written a batch's features loses nothing."""
    out = str(tmp_path / "crash")
    with monkeypatch.context() as broken:
        broken.setattr(st, "publish", lambda *_: 1 / 0)
        with pytest.raises(StreamingQueryException):
            st.stream_features(spark, small, out)
    assert st.read_or_none(spark, f"{out}/features") is None
    got = st.stream_features(spark, small, out)
    want = fp.feature_matrix(spark, small).select(*st.STREAM_FEATURE_COLUMNS)
    assert_frames_match(got.toPandas(), want.toPandas(), ["symbol", "fetched_at"], rtol=1e-9, atol=1e-9)


def test_replayed_batch_gives_one_price_per_symbol(spark, small, tmp_path, monkeypatch):
    publish, out = st.publish, str(tmp_path / "prices")

    def publish_then_stop(*version):
        publish(*version)
        raise RuntimeError("stopped after the write")

    with monkeypatch.context() as broken:
        broken.setattr(st, "publish", publish_then_stop)
        with pytest.raises(StreamingQueryException):
            st.stream_latest_prices(spark, small, out)
    got = st.stream_latest_prices(spark, small, out).toPandas()
    assert_frames_match(got, market.latest_per_symbol(spark, small).toPandas(), ["symbol"])


def test_tables_stored_as_folders_are_streamed(spark, small, tmp_path):
    for name in ("market_ticks", "ticker_frames"):
        read_table(spark, small, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = st.tick_stream_dedup(spark, str(tmp_path)).toPandas()
    want = market.tick_store_dedup(spark, small).toPandas()
    assert_frames_match(got, want[got.columns], ["symbol", "fetched_at"])
    frames = st.tick_stream_ingest(spark, str(tmp_path)).count()
    assert frames == st.tick_stream_ingest(spark, small).count() > 0
