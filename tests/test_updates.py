"""Deliveries that revise published figures, compaction and the star export, on made-up rows."""

import datetime as dt

import pytest
from compare import compare, duck
from pyspark.sql import functions as F

from gridmix.operators import feed as feed_ops
from gridmix.operators.prepare import clean_and_enrich
from gridmix.plans import merge, star_export, star_export_sql, updates
from gridmix.sources.tables_io import append_partitions

FEED = (
    "id_usina bigint, ceg string, nom_usina string, din_instante string, id_subsistema string, nom_subsistema string, "
    "nom_tipousina string, val_geracao string, ano int, landed_at timestamp"
)
RAW = "period date, year int, month int, quarter int, source string, subsystem string, id_usina bigint, mwmed double"


def delivery(spark, year, readings, day=1):
    """Readings as (plant, instant, type, value)."""
    rows = [(plant, "x", "x", instant, "S", "SUL", kind, value, year, dt.datetime(year + 1, 1, day)) for plant, instant, kind, value in readings]
    return spark.createDataFrame(rows, FEED)


def test_deliveries_log_what_they_revise(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    first = delivery(spark, 2019, [(1, "2019-05-01 00:00:00", "SOLAR", "100")])
    second = delivery(spark, 2020, [(2, "2019-05-01 00:00:00", "EOLICA", "300"), (1, "2020-05-01 00:00:00", "SOLAR", "10")])
    store = f"{scratch}/store"
    updates.update(spark, [(2019, first)], store)
    log = updates.update(spark, [(2019, first), (2020, second), (2019, first)], store)
    assert sorted(map(tuple, log.collect()), key=str) == [
        (2019, 2019, "Solar", None, 72.0, None, 100.0),
        (2020, 2019, "Eólica", None, 216.0, None, 75.0),
        (2020, 2019, "Solar", 72.0, 72.0, 100.0, 25.0),
        (2020, 2020, "Solar", None, 7.2, None, 100.0),
    ]
    assert updates.published(spark, store).count() == 3
    # a step that was cut off before it was listed leaves files but no figures
    second.write.parquet(f"{store}/step-3-cut-off/readings")
    assert updates.update(spark, [(2019, first), (2020, second), (2019, first)], store).count() == 4


def test_compaction_keeps_the_latest_readings(spark, scratch):
    old = delivery(spark, 2019, [(1, "2019-05-01 00:00:00", "SOLAR", "1"), (2, "2020-05-01 00:00:00", "SOLAR", "5")])
    new = delivery(spark, 2019, [(1, "2019-05-01 00:00:00", "SOLAR", "2")], day=2)
    store = f"{scratch}/store"
    for batch in (new, old, new, old):
        append_partitions(feed_ops.with_month(feed_ops.clean_readings(batch)), f"{store}/readings", ["period"])
    before = sorted(merge.clean_readings_table(spark, merge.current_readings(spark, store)).collect())
    assert sorted(map(tuple, merge.compact_readings(spark, store).collect())) == [(2019, 4, 1, 1, 2), (2020, 2, 1, 1, 0)]
    current = merge.current_readings(spark, store)
    assert current != f"{store}/readings" and spark.read.parquet(current).count() == 2
    assert sorted(merge.clean_readings_table(spark, current).collect()) == before
    assert sorted(map(tuple, merge.compact_readings(spark, store).collect())) == [(2019, 1, 1, 0, 0), (2020, 1, 1, 0, 0)]


def test_compacted_readings_say_how_many_rows_they_stand_for(spark, scratch):
    batch = delivery(spark, 2019, [(1, "2019-05-01 00:00:00", "SOLAR", v) for v in ("1", "2", "2")])
    append_partitions(feed_ops.with_month(feed_ops.clean_readings(batch)), f"{scratch}/store/readings", ["period"])
    merge.compact_readings(spark, f"{scratch}/store")
    stored = spark.read.parquet(merge.current_readings(spark, f"{scratch}/store"))
    assert [(r.mw, r.copies, r.versions) for r in stored.collect()] == [(2.0, 2, 3)]


def test_an_absurd_reading_is_set_aside(spark):
    feed = delivery(spark, 2019, [(1, "2019-05-01 00:00:00", "SOLAR", "100"), (1, "2019-05-01 01:00:00", "SOLAR", "99999999999999999")])
    assert [r.reason for r in feed_ops.quarantine(feed).collect()] == ["bad_value"]
    assert feed_ops.monthly_rollup(feed_ops.dedup_latest(feed_ops.clean_readings(feed))).first().mwmed == 100.0


def test_star_has_one_dimension_row_for_each_key(spark, scratch):
    day = dt.date
    rows = [
        (day(2020, 11, 1), 0, 0, 0, "Solar", "Sul", 1, 100.0), (day(2020, 11, 1), 0, 0, 0, "Solar", "Sul", 1, 100.0),
        (day(2021, 2, 1), 0, 0, 0, 'So"lar, ', None, 3, 50.0), (None, 0, 0, 0, "Hidráulica", "Norte", 1, 10.0),
    ]
    register = spark.createDataFrame([(1, "a; b"), (2, None)], "id_usina bigint, name string")
    out = f"{scratch}/star"
    found = star_export.export_star(spark, clean_and_enrich(spark.createDataFrame(rows, RAW)), register, out)
    assert sorted(map(tuple, found.collect())) == [
        (0, "Hidráulica", "Norte", 1, 7.2, 1), (202011, "Solar", "Sul", 1, 144.0, 2), (202102, 'So"lar, ', "Outro", 3, 36.0, 1),
    ]
    assert sorted(r.month_key for r in spark.read.parquet(f"{out}/months").collect()) == [0, 202011, 202012, 202101, 202102]
    assert sorted((r.id_usina, r.name) for r in spark.read.parquet(f"{out}/plants").collect()) == [(1, "a; b"), (2, None), (3, None)]
    text = spark.read.option("header", True).option("escape", '"').option("ignoreTrailingWhiteSpace", False).csv(f"{out}/sources_csv")
    assert {(r.source, r.is_renewable) for r in text.collect()} == {("Hidráulica", "true"), ("Solar", "true"), ('So"lar, ', "false")}
    with pytest.raises(ValueError, match="id_usina"):
        star_export.check_keys(found, register, "id_usina")
    with pytest.raises(ValueError, match="id_usina"):
        star_export.check_keys(found.where(F.col("id_usina") == 1), register.union(register), "id_usina")


def test_star_facts_match_their_reference_sql(spark, data_root, scratch):
    for scale in ("sf0.001", "odd"):
        found = star_export.bi_star_export(spark, f"{data_root}/{scale}", f"{scratch}/{scale}")
        assert compare(found, duck(f"{data_root}/{scale}"), star_export_sql.GENERATION_FACTS) == []
