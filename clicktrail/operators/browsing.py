"""What visitors do within a visit: from page to page, and after a search.

As for visits, events are put in order only within a slot of time, and slots within a visit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.urls import search_term
from clicktrail.operators.features import JOURNEY_KEYS
from clicktrail.operators.joins import join_on_keys
from clicktrail.operators.visits import PURCHASE, VISITS_SQL, known_visitors, number_visits, time_slot
from clicktrail.schemas import DEFAULT_FUNNEL
from clicktrail.session import Scratch

SEARCH, PRODUCT = 3, DEFAULT_FUNNEL["product"]
_SLOT, _VISIT = [*JOURNEY_KEYS, "slot"], [*JOURNEY_KEYS, "session_no"]


def _place(*values: Column) -> Column:
    """When an event came (by time, then id, nulls last), to compare, with ``values`` of it."""
    return F.struct("create_date", F.col("id_binary").isNull().alias("no_id"), "id_binary", *values)


def _slots(events: DataFrame, gap_minutes: int, *measures: Column) -> DataFrame:
    """Slots of time with their visit's number and ``measures`` of their events."""
    times = F.min("create_date").alias("started_at"), F.max("create_date").alias("ended_at")
    return number_visits(events.groupBy(*_SLOT).agg(*times, *measures), gap_minutes)


def page_flow(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How often visitors of a customer go from one page to the next of the same visit.

    A page is a URL without its parameters and fragment. A visit comes from null to its first page
    and goes from its last page to null. ``share`` is the part of all moves from ``page``.
    ``events`` has each event once.
    """
    page = F.regexp_extract("url", r"^[^?#]*", 0)
    events = known_visitors(events).select(*JOURNEY_KEYS, time_slot(gap_minutes).alias("slot"), "create_date", "id_binary", page.alias("page"))
    events = Scratch(events.sparkSession, "page-flow").store(events, "events")
    move = ["customer_binary", "page", "next_page"]

    by_time = Window.partitionBy(*_SLOT).orderBy("create_date", F.asc_nulls_last("id_binary"))
    inside = events.where("page IS NOT NULL").withColumn("next_page", F.lead("page").over(by_time))
    inside = inside.where("next_page IS NOT NULL").select(*move)

    view = F.when(F.col("page").isNotNull(), _place(F.col("page")))
    slots = _slots(events, gap_minutes, F.min(view).page.alias("first"), F.max(view).page.alias("last"))
    by_slot = Window.partitionBy(*_VISIT).orderBy("slot")
    step = lambda page, to: F.struct(page.alias("page"), to.alias("next_page"))
    on = step(F.col("last"), F.lead("first").over(by_slot))
    into = F.when(F.row_number().over(by_slot) == 1, step(F.lit(None).cast("string"), F.col("first")))
    across = slots.where("first IS NOT NULL").select("customer_binary", on.alias("on"), into.alias("into"))
    across = across.select("customer_binary", F.explode(F.array_compact(F.array("on", "into"))).alias("step"))

    moves = inside.union(across.select("customer_binary", "step.*")).groupBy(*move).agg(F.count("*").alias("n_moves"))
    totals = moves.groupBy("customer_binary", "page").agg(F.sum("n_moves").alias("n_from"))
    moves = join_on_keys(moves, totals, ["customer_binary", "page"])
    return moves.select(*move, "n_moves", (F.col("n_moves") / F.col("n_from")).alias("share"))


def search_terms(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """What visitors of a customer search for, and how many searches are followed by a product view or
    a purchase in the same visit. ``events`` has each event once."""
    events = known_visitors(events).select(
        *JOURNEY_KEYS, time_slot(gap_minutes).alias("slot"), "create_date", "id_binary", "type_value",
        F.when(F.col("type_value") == SEARCH, search_term("url")).alias("term"),
    )
    events = Scratch(events.sparkSession, "search-terms").store(events, "events")
    # A search is followed by an event of a type if the visit's last one comes after it.
    last = {"product": PRODUCT, "purchase": PURCHASE}
    slots = _slots(events, gap_minutes, *[F.max(F.when(F.col("type_value") == code, _place())).alias(s) for s, code in last.items()])
    visit = Window.partitionBy(*_VISIT)
    slots = slots.select(*_SLOT, *[F.max(s).over(visit).alias(s) for s in last])
    searches = join_on_keys(events.where("term IS NOT NULL"), slots, _SLOT)
    followed = [F.count_if(F.col(s) > _place()).alias(f"n_{s}") for s in last]
    users = searches.groupBy("customer_binary", "term", "user_binary").agg(F.count("*").alias("n_searches"), *followed)
    return users.groupBy("customer_binary", "term").agg(
        F.sum("n_searches").alias("n_searches"), F.count("*").alias("n_users"), *[F.sum(f"n_{s}").alias(f"n_{s}") for s in last]
    )


# Reference SQL (DuckDB): every page view with the one before and after it in its visit.
PAGE_FLOW_SQL = f"""{VISITS_SQL}, views AS (
    SELECT customer_binary, regexp_extract(url, '^[^?#]*') AS page, lead(page) OVER visit AS next_page, row_number() OVER visit AS place
    FROM visits WHERE url IS NOT NULL
    WINDOW visit AS (PARTITION BY customer_binary, user_binary, session_no ORDER BY create_date, id_binary)
), steps AS (
    SELECT customer_binary, page, next_page FROM views UNION ALL SELECT customer_binary, NULL, page FROM views WHERE place = 1
), moves AS (SELECT *, count(*) AS n_moves FROM steps GROUP BY ALL)
SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY customer_binary, page) AS share FROM moves"""

# Reference SQL (DuckDB): every search with a look at all that follows it in its visit.
SEARCH_TERMS_SQL = f"""{VISITS_SQL}, followed AS (
    SELECT *, count(*) FILTER (type_value = 2) OVER later > 0 AS product, count(*) FILTER (type_value = 5) OVER later > 0 AS purchase
    FROM visits WINDOW later AS (PARTITION BY customer_binary, user_binary, session_no ORDER BY create_date, id_binary
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), searches AS (
    SELECT *, trim(regexp_replace(lower(TRY(url_decode(replace(regexp_extract(
        regexp_extract(url, '^[^?]*\\?([^#]*)', 1), '(?:^|&)q=([^&]*)', 1), '+', ' ')))), '[\\t-\\r ]+', ' ', 'g')) AS term
    FROM followed WHERE type_value = 3
)
SELECT customer_binary, term, count(*) AS n_searches, count(DISTINCT user_binary) AS n_users,
    count(*) FILTER (product) AS n_product, count(*) FILTER (purchase) AS n_purchase
FROM searches WHERE term <> '' GROUP BY ALL"""
