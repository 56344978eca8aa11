"""The lasting store behind requests: later runs reuse it, other inputs never do."""

import datetime as dt
import os

from pyspark.sql import functions as F

from airlens.plans import common as C
from airlens.plans import serving
from airlens.session import subfolders, work_dir
from airlens.sources.schemas import CITY_EVENTS


def linked_tables(data_root, folder):
    source = os.path.join(data_root, "sf0.001")
    for name in os.listdir(source):
        os.symlink(os.path.join(source, name), folder / name)
    return str(folder)


def batches(spark, state):
    return [b for kind in serving.KINDS for b in subfolders(spark, f"{work_dir(spark)}/served_days/rules-1/{state[kind]}/{kind}")]


def test_a_second_run_reuses_the_store(spark, data_root, tmp_path):
    base = linked_tables(data_root, tmp_path)
    state = {kind: serving.input_state(spark, base, names) for kind, (names, _) in serving.KINDS.items()}
    t = C.tables(spark, base)
    city = t.city_events.join(C.resolved_cities(t).select("city"), "city").first()["city"]
    day = dt.date
    asked = [(city, "a", day(2021, 3, 1), day(2021, 3, 1), day(2021, 3, 5)),
             (city, "b", day(2021, 3, 2), day(2021, 3, 4), day(2021, 3, 8)),
             (city, "c", day(2021, 3, 2), day(2021, 3, 4), None), (city + "?", "d", *[day(2021, 3, 1)] * 3)]

    def ask(requests):
        return sorted(map(str, serving.answer_requests(t, spark.createDataFrame(requests, CITY_EVENTS)).collect()))

    ask(asked[:1])
    assert len(batches(spark, state)) == 2
    # A batch that a stopped run left unfinished does not count.
    os.makedirs(os.path.join(batches(spark, state)[0].removeprefix("file:"), "..", "batch-unfinished"))
    both = ask(asked)
    assert len(batches(spark, state)) == 5 and both == ask(asked) and len(batches(spark, state)) == 5
    stored = serving.stored_days(spark, f"{work_dir(spark)}/served_days/rules-1/{state['weather']}/weather",
                                 serving.WEATHER_MEASURES)
    assert stored.count() == stored.select("city", "date").distinct().count() == 8
    before = {x.split("served_before=")[1] for x in both if "event='a'" in x}
    assert before == {"False)"} and any("event='b'" in x and "served_before=True" in x for x in both)


def test_other_inputs_have_another_store(spark, data_root, tmp_path):
    base = linked_tables(data_root, tmp_path)
    before = serving.input_state(spark, base, ["cities", "readings"])
    assert before == serving.input_state(spark, base, ["cities", "readings"])
    os.unlink(tmp_path / "cities.parquet")
    C.tables(spark, os.path.join(data_root, "sf0.001")).cities.where(F.lit(True)).write.parquet(
        str(tmp_path / "cities.parquet"))
    assert before != serving.input_state(spark, base, ["cities", "readings"])
