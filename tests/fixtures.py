"""Small hand-built histories with known scores.

The ids, cookies and pages are made up for the tests.  Dates straddle every
boundary of the standard periods at as-of 20/09/2013 (ages 1-3, 1-13, 1-29).
"""

from __future__ import annotations

V, F3, W, F5 = "\u0002", "\u0003", "\u0004", "\u0005"

MAP_LINES = ["/home;1", "/phones;2", "/plans;2", "/help;100", "/off;101", "/zero;0"]

# (cookie, date, verified, [(page, embedded category, freq)])
C1 = [
    ("k1", "21/09/2013", "true", [("/home", 1, 1)]),
    ("k1", "20/09/2013", "true", [("/home", 1, 2)]),
    ("k1", "19/09/2013", "true", [("/phones", 2, 3), ("/plans", 2, 4)]),
    ("k2", "19/09/2013", "false", [("/home", 9, 1)]),
    ("k1", "17/09/2013", "true", [("/help", 100, 5)]),
    ("k1", "16/09/2013", "true", [("/off", 101, 7)]),
    ("k1", "07/09/2013", "true", [("/zero", 0, 8)]),
    ("k1", "06/09/2013", "true", [("/home", 1, 1)]),
    ("k1", "22/08/2013", "true", [("/phones", 2, 1)]),
    ("k1", "21/08/2013", "true", [("/phones", 2, 2)]),
]
C2 = [("k3", "01/01/2013", "false", [("/off", 101, 2)])]
C3 = [("k4", "9/9/2013", "true", [("/plans", 2, 6), ("/plans", 2, 1)])]


def pack(visits) -> str:
    return V.join(
        F3.join([cookie, date, flag, W.join(F5.join([p, str(c), str(f)]) for p, c, f in views)])
        for cookie, date, flag, views in visits
    )


def golden_cells(version: int = 1):
    rows = []
    for key, fict, valid, visits in (("c1", "false", "true", C1), ("c2", "true", "false", C2), ("c3", "false", "true", C3)):
        rows += [
            (key, "navi", "isfictif", fict, version),
            (key, "navi", "isvalid", valid, version),
            (key, "navi", "visites", pack(visits), version),
        ]
    return rows


CELLS_DDL = "row_key string, family string, qualifier string, value string, version bigint"
LINES_DDL = "line_no bigint, value string"


def cells_df(spark, rows):
    return spark.createDataFrame(rows, CELLS_DDL)


def lines_df(spark, lines):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(lines)], LINES_DDL)
