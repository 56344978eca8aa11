"""CSV stores round-trip; date helpers."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from airlens.functions import parsing
from airlens.sources import csv_store
from airlens.sources.schemas import DAILY_POLLUTION, DAILY_STATS

UTC = dt.timezone.utc


def test_daily_csv_round_trip(spark, tmp_path):
    folder = str(tmp_path / "out")
    names = ["Åby", "åby", "Aby", " Åby", "Å  by", "50% Town", "A%20B", "a+b", "x/y", "q=1, r"]
    rows = [(n, dt.date(2021, 1, d), 0.1 + i, None, 1e-17 * d, 12345678.9, -0.0, None)
            for i, n in enumerate(names) for d in (2, 1)]
    daily = spark.createDataFrame(rows, DAILY_POLLUTION)
    csv_store.write_daily_csv(daily.withColumn("pm10_mean", F.lit(7.0)), folder)
    csv_store.write_daily_csv(daily, folder)
    files = {f for f in os.listdir(folder) if f.endswith(".csv")}
    assert files == {n.replace("/", "%2F") + ".csv" for n in names}
    with open(os.path.join(folder, "Åby.csv"), encoding="utf-8") as f:
        assert f.read().splitlines() == [
            "date," + ",".join(DAILY_STATS), "2021-01-01,0.1,,1.0E-17,1.23456789E7,-0.0,",
            "2021-01-02,0.1,,2.0E-17,1.23456789E7,-0.0,"]
    back = csv_store.read_daily_csv(spark, folder, "pollution", exact_names=True)
    assert sorted(map(str, back.collect())) == sorted(map(str, daily.collect()))


def test_city_named_csv_files_bind_by_header(spark):
    folder = tempfile.mkdtemp(prefix="airlens-csv-")
    # Made-up daily files; the second has its columns in another order.
    with open(os.path.join(folder, "Hv%C3%ADtafj%C3%B6r%C3%B0ur.csv"), "w") as f:
        f.write("date,tavg,prcp,wdir,wspd,wpgt,pres\n2021-01-01,1.5,,200,12.0,,1010\n"
                "2021-01-02,2.0,0.4,210,,,1011\n")
    with open(os.path.join(folder, "Town.csv"), "w") as f:
        f.write("date,wspd,tavg,prcp,wdir,wpgt,pres\n2021-01-01,7.0,3.0,,,,\n")
    df = csv_store.read_daily_csv(spark, folder, "weather", start=dt.date(2021, 1, 1),
                                  end=dt.date(2021, 1, 1))
    rows = {r.city: r for r in df.collect()}
    assert set(rows) == {"Hvítafjörður", "Town"}
    assert rows["Town"].wspd == 7.0 and rows["Town"].tavg == 3.0
    assert rows["Hvítafjörður"].prcp is None and rows["Hvítafjörður"].wspd == 12.0


def test_legacy_csv_layouts_stack_by_name(spark):
    folder = tempfile.mkdtemp(prefix="airlens-csv-")
    # Made-up older files: one with PM10 only, one with both pollutants.
    with open(os.path.join(folder, "North.csv"), "w") as f:
        f.write("ID,Date,pm10_mean,pm10_max,pm10_min\n0,2021-01-01,10,20,-1\n1,2021-01-02,11,21,2\n")
    with open(os.path.join(folder, "NORTH%20SHORE.csv"), "w") as f:
        f.write("ID,Date,pm10_mean,pm25_mean,pm10_max,pm25_max,pm10_min,pm25_min\n"
                "0,2020-10-05,30,20,60,40,5,3\n")
    rows = sorted(csv_store.read_legacy_csv(spark, folder).collect(), key=lambda r: (r.city, r.date))
    assert [(r.city, r.id) for r in rows] == [("NORTH SHORE", 0), ("North", 0), ("North", 1)]
    assert rows[1].pm25_mean is None and rows[1].pm10_min == -1.0
    assert rows[0].pm25_max == 40.0


def test_date_helpers(spark):
    df = spark.createDataFrame(
        [("11072021", dt.datetime(2021, 1, 2, 3, tzinfo=UTC), "America/Mexico_City"),
         ("31022021", dt.datetime(2021, 1, 2, 3, tzinfo=UTC), "Asia/Tokyo")],
        "s string, ts timestamp, tz string")
    rows = df.select(parsing.compact_date(F.col("s")).alias("d"),
                     parsing.local_day(F.col("ts"), F.col("tz")).alias("day")).collect()
    assert rows[0].d == dt.date(2021, 7, 11) and rows[1].d is None
    assert rows[0].day == dt.date(2021, 1, 1) and rows[1].day == dt.date(2021, 1, 2)
