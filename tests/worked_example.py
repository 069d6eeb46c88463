"""A two-ticker example, small enough to check by hand.

All symbols, names and prices are made up for the tests.  On every day
open = close - 1, high = close + 1 and low = close - 2; AAA trades 100
shares a day and BBB 200.  BBB has no bar on 2022-12-29 and 2023-01-04.
"""

import json

DATES = ["2022-12-29", "2022-12-30", "2023-01-03", "2023-01-04", "2023-01-05", "2023-01-06", "2023-01-09", "2023-01-10"]
CLOSES = {
    "AAA": [9, 10, 12, 11, 13, 16, 15, 20],
    "BBB": [None, 50, 40, None, 44, 42, 48, 46],
}
VOLUMES = {"AAA": 100, "BBB": 200}
NAMES = {"AAA": "Alpha Corp", "BBB": "Beta Corp"}


def body(ticker: str) -> str:
    series = {}
    for d, c in zip(DATES, CLOSES[ticker]):
        if c is None:
            continue
        series[d] = {
            "1. open": f"{c - 1:.4f}",
            "2. high": f"{c + 1:.4f}",
            "3. low": f"{c - 2:.4f}",
            "4. close": f"{c:.4f}",
            "5. volume": str(VOLUMES[ticker]),
        }
    meta = {
        "1. Information": "Daily prices",
        "2. Symbol": ticker,
        "3. Last Refreshed": "2023-01-10",
        "4. Output Size": "Full size",
        "5. Time Zone": "US/Eastern",
    }
    return json.dumps({"Meta Data": meta, "Time Series (Daily)": dict(reversed(list(series.items())))})


def payload_rows():
    import datetime

    at = datetime.datetime(2023, 1, 11, 8, 0, 0)
    return [(i + 1, t, body(t), None, at) for i, t in enumerate(["AAA", "BBB"])]


def listing_rows():
    return [(t, NAMES[t], "NYSE", "Stock", "2000-01-03", "null", "Active") for t in ["AAA", "BBB"]]
