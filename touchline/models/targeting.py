"""Whom to contact next: customers who ask for a product because they are contacted.

Many customers would ask anyway, and contacting them earns nothing. The control groups of past
campaigns show who they are. A period at the end of the contact history serves as the campaign
to learn from: each customer's history before it gives the features, and whether the customer
asked for the product within the response window gives the outcome. One model learns this from
contacted customers and another one from control customers. The difference of their
predictions, with features as of today, is what a contact can be expected to change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.config import DEFAULT_CONFIG, AttributionConfig
from touchline.operators.attribution import attributable_communications
from touchline.operators.numbering import gapless_row_numbers
from touchline.operators.skew import join_group_facts
from touchline.session import materialize

PAIR = ["crm_prod_nm", "customer_id"]
COUNTS = ["line_contacts", "other_contacts", "agreed", "declined", "line_requests", "other_requests"]
# The last share of contacts, by time, is the campaign to learn from.
CAMPAIGN_SHARE = 0.4
RESPONSE_DAYS = 7
# One customer in so many is left out of the fit, to measure the ranking on.
HOLDOUT = 5


def _history(pairs: DataFrame, comms: DataFrame, requests: DataFrame, until: dt.datetime) -> DataFrame:
    """``pairs`` with features of what happened to each customer before ``until``; no history gives zeros."""
    flag = lambda name: F.sum(F.coalesce(F.col(name), F.lit(0))).cast("double")
    contacts = comms.where(F.col("contact_dttm") < F.lit(until)).groupBy(*PAIR).agg(
        F.count("*").alias("line_contacts"),
        flag("agree_resp").alias("agreed"),
        flag("decline_resp").alias("declined"),
        F.max("contact_dttm").alias("last_contact"),
    )
    asked = requests.where(F.col("request_dt") < F.lit(until)).groupBy(*PAIR).agg(F.count("*").alias("line_requests"))
    total = lambda rows, name: rows.groupBy("customer_id").agg(F.sum(name).alias(f"all_{name}"))
    rows = pairs.join(contacts, PAIR, "left").join(asked, PAIR, "left")
    rows = rows.join(total(contacts, "line_contacts"), "customer_id", "left").join(total(asked, "line_requests"), "customer_id", "left")
    rows = rows.fillna(0, ["line_contacts", "agreed", "declined", "line_requests", "all_line_contacts", "all_line_requests"])
    rows = rows.withColumn("other_contacts", F.col("all_line_contacts") - F.col("line_contacts"))
    rows = rows.withColumn("other_requests", F.col("all_line_requests") - F.col("line_requests"))
    days = F.coalesce(F.date_diff(F.lit(until), "last_contact"), F.lit(365))
    return rows.select(*pairs.columns, *(F.log1p(name).alias(name) for name in COUNTS), F.log1p(F.greatest(days, F.lit(0))).alias("days_since"))


def past_campaign(comms: DataFrame, requests: DataFrame, since: dt.datetime) -> DataFrame:
    """Customers contacted from ``since`` on, per product line: ``treated`` and whether they ``asked``.

    A customer counts as treated after any contact outside a control group. Customers whose
    contacts don't say which group they were in are left out.
    """
    campaign = comms.where((F.col("contact_dttm") >= F.lit(since)) & F.col("ctrl_grp_flg").isin(0, 1)).groupBy(*PAIR).agg(
        (F.min("ctrl_grp_flg") == 0).alias("treated"), F.min("contact_dttm").alias("first_contact")
    )
    wait = F.date_diff("request_dt", "first_contact")
    asked = requests.join(campaign, PAIR).where((wait >= 0) & (wait < RESPONSE_DAYS)).select(*PAIR).distinct()
    asked = asked.withColumn("asked", F.lit(1.0))
    return campaign.drop("first_contact").join(asked, PAIR, "left").fillna(0.0, ["asked"])


def is_held_out() -> Column:
    """Customers that the models don't learn from."""
    return F.pmod(F.xxhash64("customer_id", F.lit(11)), F.lit(HOLDOUT)) == 0


def _fit(rows: DataFrame) -> PipelineModel | None:
    """A model of the chance that a customer asks; None without any customer to learn from."""
    if rows.isEmpty():
        return None
    line = StringIndexer(inputCol="crm_prod_nm", outputCol="line", handleInvalid="keep")
    lines = OneHotEncoder(inputCols=["line"], outputCols=["lines"], handleInvalid="keep")
    features = VectorAssembler(inputCols=["lines", *COUNTS, "days_since"], outputCol="features")
    return Pipeline(stages=[line, lines, features, LogisticRegression(labelCol="asked", maxIter=50, regParam=0.001)]).fit(rows)


def with_uplift(rows: DataFrame, contacted: PipelineModel | None, control: PipelineModel | None) -> DataFrame:
    """``rows`` with the chance of a request with and without a contact, and the difference.

    Without contacted or control customers to learn from, there is no difference to predict: NULL.
    """
    kept = rows.columns
    for model, name in ((contacted, "if_contacted"), (control, "if_not")):
        chance = vector_to_array("probability")[1] if model else F.lit(None).cast("double")
        rows = (model.transform(rows) if model else rows).select(*kept, chance.alias(name))
        kept = rows.columns
    return rows.withColumn("uplift", F.col("if_contacted") - F.col("if_not"))


def rank_customers(
    comms: DataFrame, requests: DataFrame, config: AttributionConfig = DEFAULT_CONFIG
) -> tuple[DataFrame, DataFrame]:
    """Customers of each product line, best to contact first; and the held-out customers of the past campaign.

    The first table has crm_prod_nm, customer_id, if_contacted, if_not, uplift and rank (from 1
    in each line, equal uplifts by customer). The second one has the predictions from before the
    campaign beside ``treated`` and ``asked``, for ``gain_curve``. ``comms`` and ``requests``
    are read several times and should be stored tables.
    """
    comms = attributable_communications(comms, config).where("customer_id IS NOT NULL AND contact_dttm IS NOT NULL")
    requests = requests.withColumnRenamed("client_id_in_response_table", "customer_id").where("customer_id IS NOT NULL")
    seconds = F.unix_seconds(F.col("contact_dttm").cast("timestamp"))
    since, last = comms.agg(F.percentile_approx(seconds, 1 - CAMPAIGN_SHARE, 1000), F.max(seconds)).first()
    moment = lambda s: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s or 0)
    campaign = past_campaign(comms, requests, moment(since))
    campaign = materialize(_history(campaign, comms, requests, moment(since)), "past-campaign")
    learned = campaign.where(~is_held_out())
    models = [_fit(learned.where(group)) for group in ("treated", "NOT treated")]
    today = _history(comms.select(*PAIR).distinct(), comms, requests, moment((last or 0) + 1))
    scored = with_uplift(today, *models).select(*PAIR, "if_contacted", "if_not", "uplift")
    order = [F.col("crm_prod_nm"), F.desc_nulls_last("uplift"), F.col("customer_id")]
    placed = gapless_row_numbers(scored, order, "place")
    firsts = materialize(placed.groupBy("crm_prod_nm").agg(F.min("place").alias("first"), F.count("*").alias("size")), "line-sizes")
    ranked = join_group_facts(placed, firsts, "crm_prod_nm", "size").withColumn("rank", F.col("place") - F.col("first") + 1)
    held_out = with_uplift(campaign.where(is_held_out()), *models)
    return ranked.select(*scored.columns, "rank"), held_out.select(*PAIR, "treated", "asked", "if_contacted", "if_not", "uplift")


def gain_curve(campaign: DataFrame, steps: int = 10) -> DataFrame:
    """What contacting the best customers only would have gained, from a campaign with a control group.

    One row per step: ``share`` of customers contacted, by falling uplift, and ``gain``: the
    requests per customer of all that the contacts among them caused. A useful ranking gains
    more at each share than that share of the last gain, which is what a random order gains.
    """
    cuts = campaign.agg(F.percentile_approx("uplift", [1 - k / steps for k in range(1, steps)], 10_000)).first()[0] or []
    total = campaign.count()
    rows = []
    for least in [*cuts, None]:
        best = campaign if least is None else campaign.where(F.col("uplift") >= least)
        rate = lambda group: F.coalesce(F.avg(F.when(group, F.col("asked"))), F.lit(0.0))
        change = rate(F.col("treated")) - rate(~F.col("treated"))
        share = F.count("*") / F.lit(max(1, total))
        rows.append(best.agg(share.alias("share"), (change * share).alias("gain")))
    result = rows[0]
    for row in rows[1:]:
        result = result.unionByName(row)
    return result
