"""A hand-worked batch of eight events and the features they must produce."""

import datetime as dt

from clicktrail.schemas import FLAT_SCHEMA

# Made-up events: (id, customer, user, created, type, url, device, os, browser, referrer).
EVENTS = [
    ("e1", "A", "u1", "2019-03-14 02:05:00", 1, "/home", "iPhone", "iOS", "Safari", "https://WWW.Search.example/q"),
    ("e2", "A", "u1", "2019-03-14 02:10:00", 2, "/p/1", "iPhone", "iOS", "Safari", None),
    ("e3", "A", "u1", "2019-03-14 10:00:00", 4, "/cart", "iPhone", "iOS", "Safari", None),
    ("e4", "A", "u2", "2019-03-14 10:30:00", 5, None, "Other", "Windows", "Chrome", "http://www.search.example:80/"),
    ("e5", "B", "u2", "2019-03-14 11:00:00", 5, "/paid", "Other", "Windows", "Chrome", "social.example/x"),
    ("e6", "B", None, "2019-03-14 11:15:00", 2, "/p/2", "Other", "Windows", "Firefox", "https://social.example/"),
    ("e7", None, "u3", "2019-03-14 12:00:00", 2, "/p/3", None, None, None, None),
    ("e8", "B", "u2", "2019-03-17 11:45:00", 2, "/p/2", "Other", "Linux", "Chrome", None),
]

# event -> (customer, user, device, os, browser, referral, weekday, hour,
#           page, product, cart, purchase per hour, the same per journey, first type)
EXPECTED = {
    "e1": ("A", "u1", 1.0, 1.0, 1.0, 1.0, 5, 2, 2, 1, 0, 0, 3, 1, 1, 0, 1),
    "e2": ("A", "u1", 1.0, 1.0, 1.0, 0.0, 5, 2, 2, 1, 0, 0, 3, 1, 1, 0, 1),
    "e3": ("A", "u1", 1.0, 1.0, 1.0, 0.0, 5, 10, 1, 0, 1, 0, 3, 1, 1, 0, 1),
    "e4": ("A", "u2", 0.0, 0.0, 0.0, 1.0, 5, 10, 0, 0, 0, 0, 0, 0, 0, 0, 5),
    "e5": ("B", "u2", 0.0, 0.0, 0.0, 0.0, 5, 11, 2, 1, 0, 1, 2, 1, 0, 1, 5),
    "e7": (None, "u3", 2.0, 2.0, 2.0, 0.0, 5, 12, 1, 1, 0, 0, 1, 1, 0, 0, 2),
    "e8": ("B", "u2", 0.0, 3.0, 0.0, 0.0, 1, 11, 2, 1, 0, 1, 2, 1, 0, 1, 5),
}

# Export order per customer number: A is 1, B is 2, the null customer is 0.
EXPORT_ORDER = {1: ["e2", "e1", "e4", "e3"], 2: ["e8", "e5"], 0: ["e7"]}


def golden_flat(spark, batch_date=dt.date(2019, 3, 17)):
    rows = []
    for eid, cust, user, created, tv, url, dev, os_, br, ref in EVENTS:
        ts = dt.datetime.fromisoformat(created)
        row = {f.name: None for f in FLAT_SCHEMA.fields}
        row.update(
            id_binary=eid, customer_binary=cust, user_binary=user, create_date=ts,
            type_value=tv, url=url, device_family=dev, os_family=os_, browser_family=br,
            referrer=ref, date=ts.date(), weekday=ts.isoweekday() % 7 + 1, hour=ts.hour,
            batch_date=batch_date,
        )
        rows.append(row)
    return spark.createDataFrame(rows, FLAT_SCHEMA)
