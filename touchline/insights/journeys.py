"""Views over a customer's whole way to a request: contact fatigue and credit shared among campaigns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.attribution import attributable_communications
from touchline.operators.interval_counts import count_points_between
from touchline.session import materialize

CONTACT = ["crm_prod_nm", "customer_id", "contact_id", "contact_dttm"]
START, SUCCESS, FAILURE, CAMPAIGN = "start", "success", "failure", "campaign"


def _winning_contacts(last_touch: DataFrame) -> DataFrame:
    return last_touch.select(*CONTACT).distinct()


def contact_fatigue_curve(
    comms: DataFrame, last_touch: DataFrame, contact_history: DataFrame, batch_contacts: DataFrame, days: int = 7
) -> DataFrame:
    """Response rate by the number of contacts that the customer got in the ``days`` before.

    Every distinct contact of any channel and every distinct bulk contact of any line counts
    as a prior contact if it lies in the window that ends right before the contact.
    """
    sent = attributable_communications(comms).where("contact_dttm IS NOT NULL")
    contacts = (
        sent.select(*CONTACT, F.lit(0).alias("won"))
        .union(_winning_contacts(last_touch).select(*CONTACT, F.lit(1)))
        .groupBy(*CONTACT)
        .agg(F.max("won").alias("won"))
        # Both bounds are exclusive, so the lower one lies a microsecond before the window.
        .withColumn("after", F.col("contact_dttm") - F.make_dt_interval(F.lit(days), secs=F.lit(0.000001)))
    )
    touched = contact_history.select("customer_id", "contact_id", F.col("contact_dttm").alias("touched_at")).distinct()
    bulk = batch_contacts.select("customer_id", "crm_prod_nm", F.col("contact_dt").alias("touched_at")).distinct()
    points = touched.select("customer_id", "touched_at").union(bulk.select("customer_id", "touched_at"))
    # The count reads both more than once.
    contacts, points = materialize(contacts, "sent-contacts"), materialize(points, "contact-times")
    counted = count_points_between(contacts, points, ["customer_id"], "after", "contact_dttm", "touched_at", "prior_contacts")
    return (
        counted.groupBy("crm_prod_nm", "prior_contacts")
        .agg(F.count("*").alias("contacts"), F.sum("won").cast("long").alias("responding"))
        .withColumn("response_rate", F.col("responding") / F.col("contacts"))
    )


def _nulls_last(*names: str) -> Column:
    return F.struct(*[part for n in names for part in (F.col(n).isNull().alias(f"no_{n}"), F.col(n).alias(n))])


def campaign_steps(comms: DataFrame, last_touch: DataFrame) -> DataFrame:
    """How often customers went from one campaign to the next, or to a success or failure.

    Columns: crm_prod_nm, source and target (kind, campaign_cd), steps. A customer's touches
    of one line are taken in order of time; a journey ends in success after the last touch of
    a contact that won a request, and the next touch starts a new one. What follows a touch
    is looked up within its minute first and then in the customer's next minute with a touch,
    so that no task has to sort all touches of a very active customer.
    """
    touches = attributable_communications(comms).select(*CONTACT, "campaign_cd", F.lit(0).alias("won"))
    wins = _winning_contacts(last_touch).select(*CONTACT, F.lit(None).cast("string"), F.lit(1))
    # Wins are spread over the touches of their contact: one small group per contact.
    marked = (
        touches.union(wins)
        .groupBy(*CONTACT)
        .agg(F.max("won").alias("won"), F.collect_set(F.when(F.col("won") == 0, F.struct("campaign_cd"))).alias("campaigns"))
        .select(*CONTACT, "won", F.explode("campaigns.campaign_cd").alias("campaign_cd"))
        .withColumn("touch", _nulls_last("contact_dttm", "contact_id", "campaign_cd"))
        .withColumn("minute", F.coalesce(F.date_trunc("minute", "contact_dttm").cast("string"), F.lit("~")))
    )
    customer = ["crm_prod_nm", "customer_id"]
    minutes = marked.groupBy(*customer, "minute").agg(F.min("touch").alias("opening"))
    in_order = Window.partitionBy(*customer).orderBy("minute")
    minutes = minutes.select(
        *customer,
        "minute",
        F.lead("opening").over(in_order).alias("later"),
        (F.row_number().over(in_order) == 1).alias("first_minute"),
    )
    in_minute = Window.partitionBy(*customer, "minute").orderBy("touch")
    marked = marked.select(
        *customer,
        "minute",
        "touch",
        "won",
        F.lead("touch").over(in_minute).alias("soon"),
        (F.row_number().over(in_minute) == 1).alias("opens"),
    )
    rows = marked.join(minutes, [*customer, "minute"]).withColumn("following", F.coalesce("soon", "later"))
    state = lambda kind, code=F.lit(None).cast("string"): F.struct(F.lit(kind).alias("kind"), code.alias("campaign_cd"))
    here, there = state(CAMPAIGN, F.col("touch.campaign_cd")), state(CAMPAIGN, F.col("following.campaign_cd"))
    same_contact = F.col("following.contact_dttm").eqNullSafe(F.col("touch.contact_dttm")) & F.col(
        "following.contact_id"
    ).eqNullSafe(F.col("touch.contact_id"))
    followed = F.col("following").isNotNull()
    succeeds = (F.col("won") == 1) & ~(followed & same_contact)
    step = lambda source, target: F.struct(source.alias("source"), target.alias("target"))
    steps = F.array(
        step(here, F.when(succeeds, state(SUCCESS)).when(followed, there).otherwise(state(FAILURE))),
        F.when(succeeds & followed, step(state(START), there)),
        F.when(F.col("first_minute") & F.col("opens"), step(state(START), here)),
    )
    found = rows.select("crm_prod_nm", F.explode(steps).alias("step")).where("step IS NOT NULL")
    return found.groupBy("crm_prod_nm", "step.source", "step.target").agg(F.count("*").alias("steps"))


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """Touches, removal effect and credit of each campaign of one line, from its rows of :func:`campaign_steps`.

    The line's steps form a Markov chain. What is lost without a campaign is the probability
    of ever reaching it, times the probability of success from there.
    """
    key = lambda s: (s["kind"], s["campaign_cd"])
    sources, targets, n = steps["source"].map(key), steps["target"].map(key), steps["steps"].to_numpy()
    states = [(START, None), *sorted({s for s in sources if s[0] == CAMPAIGN}, key=lambda s: (s[1] is None, s[1] or ""))]
    place = {s: k for k, s in enumerate(states)}
    moves, wins, out = np.zeros((len(states),) * 2), np.zeros(len(states)), np.zeros(len(states))
    for source, target, count in zip(sources, targets, n, strict=True):
        out[place[source]] += count
        if target in place:
            moves[place[source], place[target]] += count
        elif target[0] == SUCCESS:
            wins[place[source]] += count
    result = pd.DataFrame({"campaign_cd": [s[1] for s in states[1:]], "touches": out[1:].astype(int)})
    result.insert(0, "crm_prod_nm", steps["crm_prod_nm"].iloc[0])
    if not wins.sum():
        return result.assign(removal_effect=None, credit=None)
    hopeful = wins > 0
    while (more := hopeful | (moves[:, hopeful].sum(axis=1) > 0)).sum() > hopeful.sum():
        hopeful = more
    chain = moves[np.ix_(hopeful, hopeful)] / out[hopeful, None]
    visits = np.linalg.inv(np.eye(len(chain)) - chain)
    success = visits @ (wins / np.maximum(out, 1))[hopeful]
    effect = np.zeros(len(states))
    effect[hopeful] = visits[0] / np.diag(visits) * success / success[0]
    effect = np.clip(effect[1:], 0, 1)
    return result.assign(removal_effect=effect, credit=wins.sum() * effect / effect.sum())


def multi_touch_attribution(comms: DataFrame, last_touch: DataFrame) -> DataFrame:
    """Each line's successes shared among its campaigns, by how many would be lost without each.

    One task solves a line's chain; its rows are pairs of campaigns that follow each other,
    so they are bounded by the campaign catalogue and not by the number of contacts.
    """
    return (
        campaign_steps(comms, last_touch)
        .groupBy("crm_prod_nm")
        .applyInPandas(
            removal_effects,
            "crm_prod_nm string, campaign_cd string, touches long, removal_effect double, credit double",
        )
    )
