"""Last-touch attribution of requests to communications.

A request of a product line is credited to the latest communication of the
same customer and line whose channel window contains it. Windows are whole
days: a contact on day ``D`` with an ``N``-day channel covers requests on
days ``D .. D+N-1``, including requests made earlier on day ``D``.

Scale design. The naive plan joins communications and requests on
(line, customer) and filters by window, which costs contacts x requests
per customer and blows up for very active customers. Here:

* candidate pairs are found by an equi-join on (line, customer, day), each
  contact expanded to its N window days, so the join never produces a
  pair outside a window;
* the winner per request never needs the pairs at all: contacts are first
  reduced to the best one per (line, customer, day, window length), each
  request meets those of its own period of ``max N`` days, and the winner is a
  ``max`` of a struct per (line, request_id), an aggregate with map-side
  combine, so even the group of all NULL request ids is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT_CONFIG, AttributionConfig
from touchline.functions.lookup import to_money
from touchline.functions.windows import in_response_window, window_days
from touchline.operators.interval_counts import count_points_between
from touchline.session import materialize as store_once

# Winner ordering: latest contact time, then larger contact, offer, customer, channel.
WINNER_FIELDS = ["contact_dttm", "contact_id", "offer_id", "customer_id", "channel_cd"]
# Which request row a winner carries: latest request time, then larger issue id, issue time, amount.
REQUEST_FIELDS = [
    "request_dt",
    "issue_id",
    "issue_dt",
    "issue_sum",
    "product_nm",
    "client_id_in_response_table",
    "start_dt",
]

RESPONSE_COLUMNS = [
    "crm_prod_nm",
    "channel_cd",
    "campaign_nm",
    "customer_id",
    "contact_id",
    "offer_id",
    "contact_dttm",
    "client_id_in_response_table",
    "product_nm",
    "request_id",
    "request_dt",
    "issue_id",
    "issue_dt",
    "start_dt",
    "issue_sum",
]


def attributable_communications(comms: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Communications rows of the product lines requests can be credited to."""
    return comms.filter(F.col("crm_prod_nm").isin(*config.product_lines))


def _windowed_contacts(comms: DataFrame, config: AttributionConfig) -> DataFrame:
    c = attributable_communications(comms, config)
    c = c.withColumn("_n", window_days("channel_cd", config.channel_window_days))
    return c.filter(F.col("_n").isNotNull() & F.col("customer_id").isNotNull() & F.col("contact_dttm").isNotNull())


def _dated_requests(requests: DataFrame, config: AttributionConfig) -> DataFrame:
    r = requests.filter(
        F.col("crm_prod_nm").isin(*config.product_lines)
        & F.col("client_id_in_response_table").isNotNull()
        & F.col("request_dt").isNotNull()
    )
    return r.withColumn("_rday", F.to_date("request_dt"))


def match_response_candidates(
    comms: DataFrame, requests: DataFrame, config: AttributionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every (communication, request) pair of one customer and line with the request in the window.

    Repeated rows on either side give repeated pairs.
    """
    c = _windowed_contacts(comms, config)
    c = c.withColumn("_off", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    c = c.withColumn("_cday", F.date_add(F.to_date("contact_dttm"), F.col("_off")))
    c = c.select("crm_prod_nm", "contact_id", "offer_id", "channel_cd", "customer_id", "contact_dttm", "_cday")
    r = _dated_requests(requests, config).select(
        F.col("crm_prod_nm").alias("_r_line"),
        F.col("client_id_in_response_table").alias("_r_customer"),
        "_rday",
        "request_id",
        "request_dt",
        "issue_id",
    )
    j = c.join(
        r,
        (c["crm_prod_nm"] == r["_r_line"]) & (c["customer_id"] == r["_r_customer"]) & (c["_cday"] == r["_rday"]),
    )
    # The day keys already place the request in the window; the predicate states the rule itself.
    j = j.filter(in_response_window("request_dt", "contact_dttm", "channel_cd", config.channel_window_days))
    return j.select(
        "crm_prod_nm",
        "contact_id",
        "offer_id",
        "channel_cd",
        "customer_id",
        "contact_dttm",
        "request_id",
        "request_dt",
        "issue_id",
    )


def best_contact_per_day(comms: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """The latest attributable contact per (line, customer, contact day, window length).

    Columns ``_d_line, _d_customer, _d_day, _d_n`` and the struct ``_best``.
    This is all a request needs to find its winner, and it is at most one row
    per customer, day and window length however many contacts there were.
    """
    c = _windowed_contacts(comms, config)
    best = F.max(F.struct(*[F.col(f) for f in WINNER_FIELDS])).alias("_best")
    return c.groupBy(
        F.col("crm_prod_nm").alias("_d_line"),
        F.col("customer_id").alias("_d_customer"),
        F.to_date("contact_dttm").alias("_d_day"),
        F.col("_n").alias("_d_n"),
    ).agg(best)


def winners_from_days(requests: DataFrame, days: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (line, request_id): the winner among ``days`` (see :func:`best_contact_per_day`).

    The join is on (line, customer, period), with periods as long as the longest
    window. A contact's window touches two periods at most, so contacts are
    repeated once at most and requests never. A request meets at most one row
    per day of two periods and window length. Works on a stream of requests as well.
    """
    length = max(1, *config.channel_window_days.values())
    period = lambda day: F.floor(F.unix_date(day) / F.lit(length))
    r = _dated_requests(requests, config)
    r = r.withColumn("_period", period(F.col("_rday")))
    d = days.withColumn("_d_last", F.date_add("_d_day", F.col("_d_n") - 1))
    d = d.withColumn("_d_period", F.explode(F.sequence(period(F.col("_d_day")), period(F.col("_d_last")))))
    j = r.join(
        d,
        (r["crm_prod_nm"] == d["_d_line"])
        & (r["client_id_in_response_table"] == d["_d_customer"])
        & (r["_period"] == d["_d_period"])
        & r["_rday"].between(d["_d_day"], d["_d_last"]),
    )
    pick = F.struct(
        *[F.col("_best")[f].alias(f"w_{f}") for f in WINNER_FIELDS],
        *[F.col(f).alias(f) for f in REQUEST_FIELDS],
    )
    agg = j.groupBy("crm_prod_nm", "request_id").agg(F.max(pick).alias("_pick"))
    return agg.select(
        "crm_prod_nm",
        "request_id",
        *[F.col("_pick")[f"w_{f}"].alias(f"w_{f}") for f in WINNER_FIELDS],
        *[F.col("_pick")[f].alias(f) for f in REQUEST_FIELDS],
    )


def last_touch_winners(comms: DataFrame, requests: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (line, request_id): the winning contact and the request row it carries.

    Columns: crm_prod_nm, request_id, the winner's fields prefixed ``w_`` and
    the carried request row's fields. The carried row is, among the request
    rows that pair with the winner, the one with the latest request time,
    then larger issue id, issue time and amount.
    """
    return winners_from_days(requests, best_contact_per_day(comms, config), config)


def winners_as_last_touch(winners: DataFrame) -> DataFrame:
    """The public columns of last-touch winners."""
    return winners.select(
        "crm_prod_nm",
        "request_id",
        F.col("w_contact_id").alias("contact_id"),
        F.col("w_offer_id").alias("offer_id"),
        F.col("w_channel_cd").alias("channel_cd"),
        F.col("w_customer_id").alias("customer_id"),
        F.col("w_contact_dttm").alias("contact_dttm"),
    )


def attribute_last_touch(comms: DataFrame, requests: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which contact earned each request: one row per (line, request_id) that has a match."""
    return winners_as_last_touch(last_touch_winners(comms, requests, config))


def attach_responses(
    comms: DataFrame,
    requests: DataFrame,
    config: AttributionConfig = DEFAULT_CONFIG,
    winners: DataFrame | None = None,
) -> DataFrame:
    """Every product-line communications row with the requests it won, or one NULL-request row.

    A row receives a request when the winner has its line and its contact and
    offer, or, for app rows, its customer and contact. Rows that share
    contact and offer with the winner but differ elsewhere (a second campaign
    name) receive it too. Amounts are not yet rounded.
    """
    c = attributable_communications(comms, config).select(
        "crm_prod_nm", "channel_cd", "campaign_nm", "customer_id", "contact_id", "offer_id", "contact_dttm"
    )
    w = winners if winners is not None else last_touch_winners(comms, requests, config)
    w = w.select(
        F.col("crm_prod_nm").alias("_w_line"),
        F.col("w_contact_id").alias("_w_contact"),
        F.col("w_offer_id").alias("_w_offer"),
        F.col("w_customer_id").alias("_w_customer"),
        "request_id",
        *REQUEST_FIELDS,
    )
    cond = (
        (c["crm_prod_nm"] == w["_w_line"])
        & (c["contact_id"] == w["_w_contact"])
        & (
            (c["offer_id"] == w["_w_offer"])
            | ((c["customer_id"] == w["_w_customer"]) & (c["channel_cd"] == F.lit(config.app_channel)))
        )
    )
    j = c.join(w, cond, "left")
    return j.select(*RESPONSE_COLUMNS)


def count_intervening_contacts(responses: DataFrame, batch_contacts: DataFrame) -> DataFrame:
    """Count bulk contacts between each contact and its request, and merge identical rows.

    A bulk contact of the same line and customer counts when it is strictly
    after the contact and strictly before the request (or at any later time
    when there is no request). Repeats count each time. Rows equal in every
    column merge into one whose count is summed, so k identical rows give k
    times the count. The amount is then rounded half-up to cents.
    """
    b = batch_contacts.select("crm_prod_nm", "customer_id", "contact_dt")
    counted = count_points_between(
        responses,
        b,
        keys=["crm_prod_nm", "customer_id"],
        lo="contact_dttm",
        hi="request_dt",
        point_time="contact_dt",
        out="_cnt",
    )
    return counted.select(
        *[to_money(c).alias(c) if c == "issue_sum" else F.col(c) for c in RESPONSE_COLUMNS],
        F.col("_cnt").alias("cnt_batch_contacts_after"),
    )


def build_responses(
    comms: DataFrame,
    requests: DataFrame,
    batch_contacts: DataFrame,
    config: AttributionConfig = DEFAULT_CONFIG,
    materialize: bool = True,
) -> DataFrame:
    """The responses table: credited requests per communication with bulk contacts in between.

    The bulk-contact count reads the attached rows several times; with
    ``materialize`` they are stored once in the shared checkpoint folder
    instead of recomputing the attribution for each read.
    """
    attached = attach_responses(comms, requests, config)
    if materialize:
        attached = store_once(attached, "attached-responses")
    return count_intervening_contacts(attached, batch_contacts)


def window_coverage_days(
    comms: DataFrame, requests: DataFrame, max_days: int, config: AttributionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Uniform window lengths (days) at which requests would find a contact.

    For every request row and every distinct earlier-or-same contact day of
    its customer and line within ``max_days``, one row with ``min_days`` =
    days back + 1: the request matches a window of that many days or more.
    Any channel with a window counts. Contacts are reduced to distinct days
    first, so the output is bounded by ``max_days`` rows per request row.
    """
    c = attributable_communications(comms, config)
    c = c.filter(
        F.col("channel_cd").isin(*config.channel_window_days.keys())
        & F.col("customer_id").isNotNull()
        & F.col("contact_dttm").isNotNull()
    )
    days = c.select(
        F.col("crm_prod_nm").alias("_d_line"),
        F.col("customer_id").alias("_d_customer"),
        F.to_date("contact_dttm").alias("_d_day"),
    ).distinct()
    r = _dated_requests(requests, config)
    r = r.withColumn("_back", F.explode(F.sequence(F.lit(0), F.lit(max_days - 1))))
    r = r.withColumn("_day", F.date_sub(F.col("_rday"), F.col("_back")))
    j = r.join(
        days,
        (r["crm_prod_nm"] == days["_d_line"])
        & (r["client_id_in_response_table"] == days["_d_customer"])
        & (r["_day"] == days["_d_day"]),
    )
    return j.select("crm_prod_nm", "request_id", "client_id_in_response_table", (F.col("_back") + 1).alias("min_days"))
