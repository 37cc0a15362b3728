"""Forecast outlooks and slippage in rain against plain Python, on made-up forecasts, rows and trains."""

import datetime as dt
import json
import random
from collections import defaultdict

from transitwx.plans.forecast_outlook import delay_outlook
from transitwx.plans.slippage import slippage_by_rain
from transitwx.schemas import LANDED_DOCUMENT, WEATHER_OBS_FLAT
from transitwx.sources.documents import minute_forecasts


def test_forecasts_pair_with_all_rows_of_their_minute(spark):
    draw, landed = random.Random(1), dt.datetime(2018, 1, 1)
    percents = {0: 0, 0.1: 10, 0.29: 20, 0.3: 30, 0.57: 50, 0.6: 60, 0.7: 70, 0.999: 90, 1: 90}
    shares = [*percents, 1.2, -0.1, None]
    documents, rows = [], [(draw.choice([None, draw.randint(0, 4000)]), draw.randint(0, 1), draw.randint(0, 1)) for _ in range(400)]
    for i in range(12):
        data = [{"time": t, "precipProbability": draw.choice(shares)} for t in range(draw.randint(-90, 90), 4000, 60)]
        documents.append({"currently": {"time": draw.randint(0, 900)}, "minutely": {"data": [*data, {"time": 60}, {"precipProbability": 0.5}]}})
    bodies = [json.dumps(d) for d in documents] + ['{"currently": {"time": 5}}', '{"minutely": {"data": [{"time": 60, "precipProbability": 0}]}}', "{"]
    landings = [(f"p{i}", landed, b) for i, b in enumerate(bodies)] + [("p0", landed, bodies[0])]
    want = defaultdict(lambda: [0, 0, 0])
    for document in documents:
        for entry in document["minutely"]["data"]:
            time, p = entry.get("time"), entry.get("precipProbability")
            if time is None or p not in percents:
                continue
            lead = max(0, (time - document["currently"]["time"]) // 600 * 10)
            for at, delay, raining in rows:
                if at is not None and at // 60 == time // 60:
                    want[lead, percents[p]] = [a + b for a, b in zip(want[lead, percents[p]], (1, delay, raining))]
    frame = spark.createDataFrame(rows, "timestamp_unix_mta long, delay int, raining int")
    got = delay_outlook(minute_forecasts(spark.createDataFrame(landings, LANDED_DOCUMENT)), frame).collect()
    assert {(r.lead_minutes, r.rain_percent): [r.pairs, r.delays, r.raining_pairs] for r in got} == want
    assert all(r.delay_rate == r.delays / r.pairs for r in got)


def test_slippage_between_first_and_last_fetch(spark):
    draw, start = random.Random(2), dt.datetime(2019, 5, 1, tzinfo=dt.timezone.utc)
    arrivals = []
    for fetch in range(12):
        at = start + dt.timedelta(seconds=90 * (fetch // 2))
        for _ in range(60):
            trip = (draw.choice("AB"), f"t{draw.randint(0, 6)}", draw.choice([None, "d"]), f"s{draw.randint(0, 3)}")
            arrivals.append((fetch, at, *trip, 10_000 + draw.randint(0, 9000)))
    readings = [(f"w{i}", draw.choice([None, draw.randint(8000, 12_000)]), draw.choice(["Light RAIN", "Clear", None]), *[None] * 9) for i in range(25)]
    trips = defaultdict(dict)
    for fetch, at, route, trip, day, stop, time in arrivals:
        seen = trips[route, trip, day, stop]
        seen[at, fetch] = min(time, seen.get((at, fetch), time))
    groups = defaultdict(list)
    for (route, *_), seen in trips.items():
        if len(seen) > 1:
            last = seen[max(seen)]
            gap, _, _, summary = min((abs(w[1] - last), w[1], w[0], w[2]) for w in readings if w[1] is not None)
            groups[route, int("rain" in (summary or "").lower()) if gap <= 3600 else None].append(last - seen[min(seen)])
    columns = "fetch_id long, fetched_at timestamp, route_id string, trip_id string, start_date string, stop_id string, arrival_time long"
    got = slippage_by_rain(spark.createDataFrame(arrivals, columns), spark.createDataFrame(readings, WEATHER_OBS_FLAT)).collect()
    want = {k: (len(v), sum(v) / len(v), sorted(v)[-(-9 * len(v) // 10) - 1]) for k, v in groups.items()}
    assert {(r.route_id, r.raining): (r.arrivals, r.mean_slippage, r.p90_slippage) for r in got} == want
