"""Streaming jobs equal their batch counterparts across stops, restarts and late files."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetzones.operators import occupancy as occ
from fleetzones.operators import quality, vehicles
from fleetzones.sources.feeds import pings_union
from fleetzones.sources.tables import read_table, read_zones
from fleetzones.streaming.ingest_stream import IngestStream, stream_raw_feeds
from fleetzones.streaming.live_positions import LivePositions
from fleetzones.streaming.occupancy_stream import OccupancyStream, stream_feeds
from tests.compare import rows_of_spark, same_rows
from tests.conftest import data_root

SPAN = (datetime(2026, 3, 2), datetime(2026, 3, 4))


@pytest.fixture(scope="module")
def staged(spark):
    """Both feeds of sf0.001 split into files by time: the late half (newer
    pings) arrives first, the early half afterwards, as late data."""
    src = os.path.join(data_root(), "sf0.001")
    root = tempfile.mkdtemp(prefix="fz-stream-")
    folders = {}
    for name in ("taxigps", "k_h_taxigps"):
        df = read_table(spark, src, name)
        folder = os.path.join(root, name)
        late_cut = F.col("pos_time") >= F.lit("2026-03-03").cast("timestamp")
        df.where(late_cut).repartition(3).write.parquet(os.path.join(folder, "part1"))
        folders[name] = (df, folder)
    return src, root, folders


def _add_early_files(spark, folders):
    for name, (df, folder) in folders.items():
        early = df.where(~(F.col("pos_time") >= F.lit("2026-03-03").cast("timestamp"))
                         | F.col("pos_time").isNull())
        early.repartition(2).write.parquet(os.path.join(folder, "part2"))


def test_occupancy_stream_restarts_and_late_files(spark, staged):
    src, root, folders = staged
    zones = read_zones(spark, src)
    out = tempfile.mkdtemp(prefix="fz-occ-")
    main, second = folders["taxigps"][1] + "/*", folders["k_h_taxigps"][1] + "/*"
    first = OccupancyStream(spark, zones, *SPAN, out)
    first.start(stream_feeds(spark, main, second, max_files_per_trigger=1)).awaitTermination()
    _add_early_files(spark, folders)
    again = OccupancyStream(spark, zones, *SPAN, out)
    again.start(stream_feeds(spark, main, second, max_files_per_trigger=1)).awaitTermination()
    again.emit_closed(through=SPAN[1])
    again.emit_closed(through=SPAN[1])
    pings = pings_union(read_table(spark, src, "taxigps"), read_table(spark, src, "k_h_taxigps"))
    inside = pings.where((F.col("pos_time") >= F.lit(SPAN[0])) & (F.col("pos_time") < F.lit(SPAN[1])))
    want = occ.occupancy_by_window(inside, zones)
    ok, why = same_rows(rows_of_spark(again.read_summary()), rows_of_spark(want.summary))
    assert ok, why
    ok, why = same_rows(rows_of_spark(again.read_detail()), rows_of_spark(want.detail))
    assert ok, why
    alerts = rows_of_spark(OccupancyStream(spark, zones, *SPAN, out, alert_limit=20).read_alerts())
    assert len(alerts) == want.summary.where(F.col("aggregated_quantity") >= 20).count()


def test_ingest_and_live_positions_streams(spark, staged):
    src, root, folders = staged
    main, second = folders["taxigps"][1] + "/*", folders["k_h_taxigps"][1] + "/*"
    ing = IngestStream(spark, tempfile.mkdtemp(prefix="fz-ing-"))
    ing.run_to_end(stream_raw_feeds(spark, main, second, max_files_per_trigger=2))
    ing.run_to_end(stream_raw_feeds(spark, main, second, max_files_per_trigger=2))
    raw = (read_table(spark, src, "taxigps"), read_table(spark, src, "k_h_taxigps"))
    want = quality.clean_pings(quality.validate_feeds(*raw))
    ok, why = same_rows(rows_of_spark(ing.read_clean()), rows_of_spark(want))
    assert ok, why
    live = LivePositions(spark, tempfile.mkdtemp(prefix="fz-live-"), SPAN[1])
    live.run_to_end(stream_feeds(spark, main, second, max_files_per_trigger=1))
    want = vehicles.vehicle_last_position(pings_union(*raw), SPAN[1])
    ok, why = same_rows(rows_of_spark(live.read()), rows_of_spark(want))
    assert ok, why


def test_span_without_pings_gives_empty_tables(spark, staged):
    src, _, folders = staged
    job = OccupancyStream(spark, read_zones(spark, src), datetime(2020, 1, 1), datetime(2020, 1, 2), tempfile.mkdtemp(prefix="fz-occ-"))
    job.run_to_end(stream_feeds(spark, folders["taxigps"][1] + "/*", folders["k_h_taxigps"][1] + "/*"))
    assert [t.count() for t in (job.read_summary(), job.read_detail(), job.read_alerts())] == [0, 0, 0]
