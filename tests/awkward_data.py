"""A small dataset of edge cases. All of it, including the corrupt text, is synthetic.

Covers hot keys, duplicate rows, nulls, constant and duplicate series, 53-week years, and every
kind of malformed line and response body that the readers handle.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from feverline.sources.archive import SCHEMAS
from tests.support import write_table

CASE_HEADER = (
    "report_date,location,location_type,data_field,data_field_code,"
    "time_period,time_period_type,value,unit"
)


def epiweek_of(day: date) -> int:
    """Return the epiweek of ``day``, counting weeks from the Sunday on or before 4 January."""
    for year in (day.year + 1, day.year, day.year - 1):
        year_start = date(year, 1, 4)
        while year_start.weekday() != 6:
            year_start -= timedelta(days=1)
        if year_start <= day:
            return year * 100 + (day - year_start).days // 7 + 1
    raise AssertionError(day)


SUNDAYS = [date(2007, 11, 25) + timedelta(weeks=n) for n in range(478)]
WEEKS = [epiweek_of(sunday) for sunday in SUNDAYS]


def write_edge_case_tables(folder: Path) -> str:
    """Write every input table with edge-case rows."""
    for table, build_rows in _BUILDERS.items():
        write_table(
            folder / f"{table}.parquet", table, build_rows(random.Random(table))
        )
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    """Write every input table with its schema but no rows."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, [])
    return str(folder)


def _seasonal_ili(week_no: int) -> float:
    return 1 + 4 * max(0.0, math.cos((week_no - 9) * 2 * math.pi / 52.18)) ** 3


def _with_row_ids(rows, rng):
    rows = list(rows)
    rng.shuffle(rows)
    return [(index - 50, *row) for index, row in enumerate(rows)]


def _as_lines(file_name: str, lines: list[str], first: int = 1):
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, first)]


def _pagecount_lines(rng):
    edge_case_titles = """
        Fever#Signs F%65ver F%2565ver FEVER Caf%C3%A9 Café %C3%A9tat 100% 5%2 A%ZZ A%FF A%E2%82B
        A%ED%A0%80 Q%2B%2B Q%2B Q D%2523_minor #top Silicon .png Xpng A.png A.png%0A Talk:A Talk
        Media_talk:A User_talk%3AA fever %66ever Sore+throat A%20B A%2520B A%09B Main_Page Search
        Search#x 404_error/ {brace} `tick` O'Neil 😷 %F0%9F%98%B7
    """.split() + ["", "L" * 100, "L" * 101, "😷" * 100, "😷" * 101]
    edge_case_lines = [f"en {title} 2 9" for title in edge_case_titles] + [
        *(
            "",
            " ",
            "en",
            "en Fever 3",
            "en Fever 3 ",
            "en Fever 3 9 more fields",
            " en Fever 3 9",
        ),
        *(
            f"en Fever {views} 9"
            for views in ("x", "", "-1", "+1", "1.0", "٣", "9" * 19, "007")
        ),
        *("EN Fever 1 9", "en.b Fever 1 9", "de Fieber x 9", "zh Zero 0 9"),
        *("en Large 2147483647 9", "en Huge 2147483647 9", "en Huge 1 9"),
        *[f"en Short_and_vast {2**63 - 1}"] * 2,
    ]
    for day_no in range(0, 84, 3):
        day = date(2007, 12, 20) + timedelta(days=day_no)
        for hour, arrival_hour in ((1, 2), (7, 47), (9, 48), (23, 400)):
            path = f"{day:%Y/%Y-%m}/pagecounts-{day:%Y%m%d}-{hour:02}0000.gz"
            arrived_at = datetime.combine(day, time()) + timedelta(hours=arrival_hour)
            lines = [f"en Fever {round(_seasonal_ili(day_no // 7 + 3) * 9)} 9"] * 8
            lines += [
                f"en Topic_{rng.randrange(9)} {rng.randrange(50)} 9" for _ in range(9)
            ]
            lines += [f"de Fever {rng.randrange(9)} 9", "en Unread 0 9"]
            lines += edge_case_lines if day_no in (15, 30) else []
            yield from ((path, arrived_at, line) for line in lines)
    for path in (
        "pagecounts-20080105-120000.gz",
        "2008/pagecounts-20080104-000000.gz.tmp",
        "2008/pagecounts-20080230-000000.gz",
        "2008/old-pagecounts-20080104-000000.gz",
        "pagecounts-20080104-000000.gz/notes.gz",
    ):
        yield path, datetime(2008, 3, 1), "en Fever 5 9"
    yield "pagecounts-20080420-000000.gz", datetime(2008, 4, 20), "en Fever 0 9"


def _hourly_views(rng):
    for week_no, sunday in enumerate(SUNDAYS[:331]):
        week_start = datetime.combine(sunday, time())
        hours = [week_start + timedelta(hours=n) for n in (0, 167, rng.randrange(168))]
        level = _seasonal_ili(week_no)
        if week_no == 100:
            continue
        for hour in hours:
            if week_no != 120:
                yield from [("en", hour, 3_000_000_000 + rng.randrange(10**8))] * 3
            yield "en-Fever", hour, round(level * 90) + rng.randrange(40)
            yield "en-FEVER", hour + timedelta(minutes=30), rng.choice([None, 1, 2])
            shared_count = round(level * 20) + rng.randrange(20)
            yield from (
                ("en-Twin_a", hour, shared_count),
                ("en-Twin_b", hour, shared_count),
            )
        yield "en-Élan", hours[2], rng.randrange(500)
        yield "en-Flat", hours[2], round(level * 99)
        yield "en-Silent", hours[2], None
        yield "en-Early", hours[2], round(
            _seasonal_ili(week_no + 2) * 50
        ) + rng.randrange(30)
    hour_ts = datetime(2011, 5, 5, 9)
    yield from (
        ("en-", hour_ts, 4),
        ("x", hour_ts, 5),
        ("en-En", hour_ts, 6),
        ("", hour_ts, -7),
    )
    yield "en-Before_the_study", datetime(2007, 11, 26), 8


def _matrix_lines(rng):
    decimal_lines = [
        f"2008-12-{day} 05:00:00,0.1,-0.75,1,3\r"
        for day in range(21, 27)
        for _ in range(5)
    ]
    yield from _as_lines(
        "mixed dialect+.csv",
        [
            'timestamp,en-A.b,"en-Say_""Hi"",_north",en-a.B,en\r',
            *decimal_lines,
            '"2009-01-20 00:00:00","4",NaN,,12.0\r',
            "2009-01-20 00:00:00,1e3,+1, 2,.5\r",
            "2009-01-21 00:00:00,1,2,3\r",
            "2009-01-21 00:00:00,1,2,3,4,5\r",
            "2009-02-30 00:00:00,1,2,3,4\r",
            "2009-03-01 24:00:00,1,2,3,4\r",
            "2009-03-01,1,2,3,4\r",
            "",
        ],
    )
    boundary_lines = [
        "2007-12-08 23:00:00,1",
        "2007-12-09 00:00:00,2",
        "2007-12-30 00:00:00,",
    ]
    yield from _as_lines("edges.csv", ["timestamp,en", *boundary_lines], first=7)
    yield from _as_lines("header_only.csv", ["timestamp,en-A,en"])
    yield from _as_lines(
        "no_header.csv", ["2010-01-01 00:00:00,5", "2010-01-02 00:00:00,6"]
    )
    yield from _as_lines(
        "too_late.csv", ["timestamp,en", "2014-03-02 00:00:00,1", "broken"]
    )


def _weekly_views(rng):
    def generate_rows():
        for week_no, week in enumerate(WEEKS):
            if week in (201020, 201453):
                continue
            level, shared_count = _seasonal_ili(week_no), round(
                _seasonal_ili(week_no) * 70
            ) + rng.randrange(60)
            yield from (
                ("fever", week, round(level * 900) + rng.randrange(500))
                for _ in range(5)
            )
            yield from (("twin_a", week, shared_count), ("twin_b", week, shared_count))
            yield from (("flat", week, 7), ("silent", week, None))
            yield "early", week, round(
                _seasonal_ili(week_no + 2) * 300
            ) + rng.randrange(99)
            yield "spike", week, 10**12 if week == 200820 else 10**6 + rng.randrange(4)
            yield "step", week, 3 if week < 201420 else rng.randrange(9)
            yield "Fever", week, rng.randrange(99)
            if rng.random() < 0.7:
                yield "élan", week, rng.choice([None, *range(9)])
            if week > 201540:
                yield "a|late", week, round(level * 10)
        yield from (
            ("fièvre_de_lune", 201020, 3),
            ("outside", 201701, 3),
            ("once", 200853, 4),
        )

    return _with_row_ids(generate_rows(), rng)


def _watchlist_lines(rng):
    names = [
        "fever",
        " fever\r",
        "\ttwin_a\v",
        "twin_b\f",
        "flat",
        "silent",
        "early",
        "spike",
    ]
    names += ["step", "élan", "a|late", "outside", "once", "Topic_1", "topic_2", " x"]
    return [(name,) for name in (*names, "", " \r", "never_seen")]


def _ili_records(rng):
    def generate_rows():
        for week_no, week in enumerate(WEEKS[:-2]):
            for region, lag in (
                ("nat", 0),
                ("nat", 2),
                ("nat", 2),
                ("reg1", 1),
                ("flat", 0),
            ):
                if week == 201210 and region == "nat":
                    continue
                value = (
                    1.1
                    if region == "flat"
                    else round(_seasonal_ili(week_no) + rng.random(), 4)
                )
                value = None if rng.random() < 0.02 else value
                yield region, week, WEEKS[week_no + lag], value, value and value * 1.1
        yield "young", 201601, 201601, 2.0, None

    return _with_row_ids(generate_rows(), rng)


def _feed_records(rng):
    def generate_rows():
        for week_no in range(365, 445):
            week = WEEKS[week_no]
            level = _seasonal_ili(week_no)
            for location in ("north", "North", "collinear", "frozen", "short")[
                : 4 + (week > 201545)
            ]:
                value = round(level + rng.random(), 2)
                for lag in (0, 1, 2, 2):
                    yield "ilinet", None, location, week, WEEKS[
                        week_no + lag
                    ], value + rng.random()
                lookup = (
                    0.1
                    if location == "frozen"
                    else round(level * 1000 + rng.random() * 99, 2)
                )
                chatter = (
                    lookup * 0.3 + 1
                    if location in ("collinear", "frozen")
                    else rng.random()
                )
                readings = {
                    "lookup": lookup,
                    "chatter": chatter,
                    "pharmacy": rng.random() / 1000,
                }
                for sensor, reading in readings.items():
                    yield "sensors", sensor, location, week, None, reading
                feed = rng.choice(
                    ["nowcast", "stateili", "gft", "cdc", "flusurv", "ilinet"]
                )
                issue = rng.choice([None, WEEKS[week_no + 3]])
                yield feed, rng.choice(
                    [None, "", "x"]
                ), location, week, issue, rng.choice([None, 2.5])
                yield "forecast", rng.choice(
                    ["sys_a", "sys_b"]
                ), location, week, None, level
                yield "ght", rng.choice(
                    ["velkar fever", None]
                ), location, week, None, level * 3

    return _with_row_ids(generate_rows(), rng)


def _feed_responses(rng):
    def ok_body(*records):
        return json.dumps({"result": 1, "message": "ok", "epidata": records})

    def view(article, week, count):
        return {"article": article, "epiweek": week, "count": count}

    def ili(region, week, issue, value):
        return {
            "region": region,
            "epiweek": week,
            "issue": issue,
            "ili": value,
            "wili": value,
        }

    view_bodies = [
        ok_body(
            view("fever", 201501, 1),
            view("fever", 201502, 2),
            view("fever", 201503, None),
        ),
        ok_body(
            view("flat", 201401, 7),
            view("fever", 201610, 10),
            view("silent", 201501, None),
        ),
        ok_body(
            view("élan", 201501, 5), view("élan", 201501, 6), view("new", 199901, 2**40)
        ),
        ok_body(
            view("élan", 201501, None),
            view("élan", 201502, -3),
            view("silent", 200750, 1),
        ),
        ok_body(
            view("step", "201501", 1),
            view("step", 201501, 1.0),
            view("step", 201502, "3"),
        ),
        ok_body(view(None, 201501, 1), {"hour": {"count": 3}}, view("x", 201501, [1])),
        ok_body(view("no_real_week", 7, 1)),
        ok_body(
            7,
            None,
            [1, {"result": 2}],
            view("after_junk", 201501, True),
            view("z", 201501, 4),
        ),
        '{"epidata": [{"article": "\\u00e9\\"", "epiweek": 201501, "count": 3}], "result": 1}\n',
        *(ok_body(), '{"result": 1}', '{"result": 1, "epidata": {"article": "a"}}'),
        ok_body(view("cut", 201501, 1))[:-1],
        ok_body(view("trailing", 201501, 1)) + " x",
        ok_body(view("twice", 201501, 1)) + "," + ok_body(),
        f"[{ok_body(view('wrapped', 201501, 1))}]",
        *(
            None,
            "",
            " ",
            "null",
            "1",
            "<html>",
            "{}",
            '{"result": null, "message": null}',
        ),
        *('{"result": "1"}', '{"result": 1.0}', '{"result": true}', "{'result': 1}"),
        json.dumps(
            {"result": -2, "message": "no results", "epidata": [view("no", 201501, 1)]}
        ),
    ]
    ili_bodies = [
        ok_body(ili("nat", 201501, 201510, 3), ili("nat", 201501, 201502, 4.5)),
        ok_body(ili("nat", 201502, 201502, 1.5), ili("nat", 201503, 201505, None)),
        ok_body(
            ili("reg9", 201501, 201501, "NaN"),
            ili("nat", 201610, None, 2.0),
            ili(None, 1, 1, 1),
        ),
        '{"result": 0, "message": "timeout"}',
    ]
    bodies = [("wiki", body) for body in view_bodies] + [
        ("fluview", body) for body in ili_bodies
    ]
    for response_id, (feed, body) in enumerate(bodies):
        yield response_id, feed, f"page={response_id}", datetime(2018, 1, 1), body


def _daily_view_responses(rng):
    days = [date(2016, 1, 20) + timedelta(days=n) for n in range(130)]
    views_by_day = {
        str(day): {"Virus": n * n, "Flat": 3, "Noise": rng.randrange(9)}
        for n, day in enumerate(days)
    }
    bodies = [
        ("en.wikipedia", json.dumps(views_by_day)),
        ("zh-min.wikipedia", json.dumps(dict(list(views_by_day.items())[:20]))),
        (
            "en.wikipedia",
            '{"2016-02-10": {"Virus":null, "Flat":1.0, "Noise":"2", "\\u00e9": 4}}',
        ),
        (
            "de.wikipedia",
            '{"2016-01-01": {"A": 1, "A": 2, "B": 1}, "2016-01-01": {"B": [3]}}',
        ),
        (
            "de.wikipedia",
            '{"2016-02-30": {"A": 1}, "2016-1-1": {"A": 1}, "2016-01-02": {"A": 5}}',
        ),
        (
            "de.wikipedia",
            '{"2016-01-03": 7, "2016-01-04": null, "2016-01-05": {"A": {"B": 1}}}',
        ),
        (
            "fr.wikipedia",
            '{"2014-12-31": {"A":1}, "2015-01-01": {"A":2}, "2017-01-01": {"A":3}}',
        ),
        (".wikipedia", '{"2016-12-31": {"": 1}}'),
        ("en.wikibooks", '{"2016-01-01": {"A": 1}}'),
        *(
            ("it.wikipedia", body)
            for body in (None, "", "[]", '{"2016-01-01": {"A": 1}')
        ),
        ("it.wikipedia", '{"2016-01-01": {"A": 1}}}'),
    ]
    return [(response_id, *response) for response_id, response in enumerate(bodies)]


def _case_report_lines(rng):
    for week_no in range(16):
        day = date(2016, 2, 3) + timedelta(weeks=week_no)
        lines = [CASE_HEADER, f"{day},North,state,local,N1,NA,NA,{week_no**3},cases"]
        lines += [
            f'"{day}","South, ""old""","state","local","S1",NA,"","{20 - week_no}","cases"\r'
        ]
        lines += [
            f"{day},East,state,travel,E1,NA,NA,{rng.choice(['NA', '<5', 9])},cases"
        ] * 2
        yield from _as_lines(f"report-{day}.csv", lines[: 2 if week_no == 5 else None])
    values = ["", " 1", "-1", "1.0", "9" * 19, "007"]
    edge_cases = [
        f"2016-02-05, West ,NA,local,,NA,NA,{value},cases" for value in values
    ]
    edge_cases += [
        "",
        "\r",
        "2016-02-05,a,b",
        "2016-02-05,a,b,c,d,e,f,1,g,",
        ",,,,,,,,",
        CASE_HEADER,
    ]
    edge_cases += [
        f"{day},a,b,c,d,e,f,1,g" for day in ("2016-02-30", "2016-2-5", " 2016-02-05")
    ]
    edge_cases += ["2016-02-06,NA,b,NA,d,e,f,NA,", "2016-02-07,#Île\\,b,,d,e,f,3,g"]
    edge_cases += [
        "2016-02-08" + "," * 30_000,
        '2016-02-08,"' + "," * 30_000 + '",b,c,d,e,f,1,g',
    ]
    yield from _as_lines("odd.csv", edge_cases)


def _dated_target_lines(rng):
    lines = [
        "2011-01-01,1.5",
        "2011-01-01,2.5\r",
        "2011-01-08,3",
        "2011-01-08,NA",
        "2011-01-15,",
    ]
    lines += [
        "2011-01-22,-1.25",
        "2011-01-22,9,9",
        "2011-01-29,1e3",
        "2011-02-04,4",
        "total,9",
        "",
    ]
    lines += [
        '2011-02-05,"4"',
        '2011-02-12,"4,5"',
        "2011-02-30,1",
        "2011-02-19, 1",
        "2011-02-26",
    ]
    return enumerate(lines, 1)


def _forum_comments(rng):
    saturday_11pm = 1451775600
    edge_case_times = [
        saturday_11pm - 1,
        saturday_11pm,
        saturday_11pm + 1,
        saturday_11pm + 3600,
        1190000000,
        None,
    ]
    for index, created_utc in enumerate(edge_case_times):
        yield index, created_utc, "edges", None, None, 'two\nlines, "quoted" \\'
    yield from [(9, 1420070400, "hot", "echo", 1, "")] * 300
    yield from (
        (9, 1420070400, "hot", "echo", 2, None),
        (9, 1420070401, None, "echo", 2, None),
    )
    yield from (
        (10, 1451610000, "new_year", "a", 0, "x"),
        (11, 1190000000, "early", "a", 0, "x"),
    )
    for index in range(600):
        created_utc = rng.randrange(1199145600, 1483228800)
        if not 1293840000 <= created_utc < 1325376000:
            yield 100 + index, created_utc, rng.choice(["flu", "Flu"]), "b", 1, "sick"


_BUILDERS = {
    "pagecount_lines": _pagecount_lines,
    "hourly_views": _hourly_views,
    "matrix_lines": _matrix_lines,
    "weekly_views": _weekly_views,
    "watchlist_lines": _watchlist_lines,
    "ili_records": _ili_records,
    "feed_records": _feed_records,
    "feed_responses": _feed_responses,
    "daily_view_responses": _daily_view_responses,
    "case_report_lines": _case_report_lines,
    "dated_target_lines": _dated_target_lines,
    "forum_comments": _forum_comments,
}
