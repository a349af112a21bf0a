"""Report rules on small star tables built here, with hand-worked answers."""

from __future__ import annotations

import datetime as dt

from flightlake.plans import cleaning, reports

FACT = ("accident_key long, time_key long, severity_key long, aircraft_key long, geography_key long, "
        "phase_key long, operation_key long, weather_key long, event_id string, accident_number string, "
        "fatal_injuries int, serious_injuries int, minor_injuries int, uninjured int")


def _fact(spark, rows):
    """Facts from (event_id, time_key, aircraft_key, weather_key, fatal, serious, minor, uninjured)."""
    full = [(i, t, 1, a, 1, 1, 1, w, e, f"AN{i}", f, s, m, u)
            for i, (e, t, a, w, f, s, m, u) in enumerate(rows)]
    return spark.createDataFrame(full, FACT)


def test_modern_events_start_in_1982(spark):
    time = spark.createDataFrame([(1, dt.date(1981, 12, 31), None), (2, dt.date(1982, 1, 1), None)],
                                 "time_key long, event_date date, publication_date date")
    fact = _fact(spark, [("E81", 1, 1, 1, 0, 0, 0, 1), ("E82", 2, 1, 1, 3, 0, 0, 1)])
    rows = [tuple(r) for r in reports.modern_events(fact, time).collect()]
    assert rows == [("E82", 1982, 1, 3)]


def test_weather_classes_are_case_sensitive(spark):
    time = spark.createDataFrame([(1, dt.date(2000, 5, 5), None)], "time_key long, event_date date, publication_date date")
    weather = spark.createDataFrame([(1, "VMC"), (2, "vmc"), (3, "Unk"), (4, "IMC")], "weather_key long, weather_condition string")
    fact = _fact(spark, [("A", 1, 1, 1, 0, 0, 0, 1), ("B", 1, 1, 2, 0, 0, 0, 1),
                         ("C", 1, 1, 3, 0, 0, 0, 1), ("D", 1, 1, 4, 0, 0, 0, 1)])
    got = {r.event_id: r.weather for r in reports.event_weather(fact, time, weather).collect()}
    assert got == {"A": "VMC", "B": "UNKNOWN", "C": "UNKNOWN", "D": "IMC"}


def test_category_risk_keeps_more_than_50_and_averages_rates(spark):
    aircraft = spark.createDataFrame([(1, "Blimp"), (2, "Glider"), (3, "UNKNOWN")],
                                     "aircraft_key long, aircraft_category string")
    rows = [("b", 1, 1, 1, 0, 0, 0, 1)] * 50
    rows += [("g1", 1, 2, 1, 1, 0, 0, 0), ("g2", 1, 2, 1, 0, 0, 0, 9), ("g3", 1, 2, 1, 0, 0, 0, 0)]
    rows += [("g", 1, 2, 1, 0, 0, 0, 1)] * 48
    rows += [("u", 1, 3, 1, 0, 0, 0, 1)] * 60
    got = [tuple(r) for r in reports.category_risk(_fact(spark, rows), aircraft).collect()]
    # 51 glider facts: rates 100, 0 and 48 zeros over the 50 with people (g3 has nobody)
    assert got == [(None, "Glider", 51, 1, 2.0)]


def test_lethality_mean_of_ratios_skips_empty_events(spark):
    aircraft = spark.createDataFrame([(1, "Balloon")], "aircraft_key long, aircraft_category string")
    rows = [("a", 1, 1, 1, 1, 0, 0, 0), ("b", 1, 1, 1, 0, 0, 0, 9), ("c", 1, 1, 1, 0, 0, 0, 0)]
    rows += [("x", 1, 1, 1, 0, 0, 0, 0)] * 48
    got = reports.category_risk(_fact(spark, rows), aircraft).first()
    assert got.lethality_pct == 50.0


def test_maker_stats_keeps_upper_case_unknown(spark):
    # made-up records: a maker delivered as 'Unknown' becomes 'UNKNOWN' when cleaned
    from flightlake.plans.schema import SOURCE_COLUMNS

    cols = ", ".join(f"{c} string" for c in SOURCE_COLUMNS)
    values = [(1, "E1", "Unknown", "Destroyed"), (2, "E2", "Acme", "Minor")]
    raw = spark.createDataFrame(
        [(r, "extract_200001.csv", *[{"event_id": e, "make": m, "aircraft_damage": d}.get(c)
                                     for c in SOURCE_COLUMNS]) for r, e, m, d in values],
        f"record_no long, extract_name string, {cols}")
    silver = cleaning.raw_to_silver(raw, dt.datetime(2024, 1, 1))
    got = [tuple(r) for r in reports.maker_stats(silver).collect()]
    assert sorted(got) == [("Acme", 1, 0, 0), ("UNKNOWN", 1, 0, 1)]


def test_views_are_registered_by_name(spark):
    from oracle import data_dir

    folder = data_dir("sf0.001")
    fatal = reports.run_fatal_events(spark, folder)
    makers = reports.run_maker_stats(spark, folder)
    assert spark.table("fatal_events").count() == fatal.count()
    assert spark.sql("SELECT count(*) FROM maker_stats").first()[0] == makers.count()
    deaths = [r.deaths for r in spark.table("fatal_events").collect()]
    assert deaths == sorted(deaths, reverse=True) and min(deaths) > 0
