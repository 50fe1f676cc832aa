"""Campaign classifier as one JVM-side column expression.

The classifier decides the product line of a campaign from its name and the
offer's product code. It is an ordered ``when`` chain of literal substring
tests, so it runs inside whole-stage codegen and needs no Python worker.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.config import CLASSIFIER_RULES, ClassifierRule


def _any_contains(text: Column, needles: tuple[str, ...]) -> Column | None:
    if not needles:
        return None
    return reduce(lambda a, b: a | b, [text.contains(F.lit(n)) for n in needles])


def _none_contains(text: Column, needles: tuple[str, ...]) -> Column | None:
    hit = _any_contains(text, needles)
    return None if hit is None else ~hit


def _rule_condition(rule: ClassifierRule, name: Column, raw_name: Column, code: Column) -> Column:
    positives = [
        c
        for c in (
            _any_contains(name, rule.name_any),
            _any_contains(code, rule.code_any),
            _any_contains(raw_name, rule.raw_name_any),
        )
        if c is not None
    ]
    cond = reduce(lambda a, b: a | b, positives) if positives else F.lit(True)
    for extra in (_none_contains(name, rule.name_none), _none_contains(code, rule.code_none)):
        if extra is not None:
            cond = cond & extra
    return cond


def product_line(
    campaign_nm: Column | str,
    product_cd: Column | str,
    rules: tuple[ClassifierRule, ...] = CLASSIFIER_RULES,
    strict: bool = False,
) -> Column:
    """Product line of a (campaign name, product code) pair; the first matching rule wins.

    Name tests run on the lower-cased name, product-code tests on the code as
    written, with a NULL code read as an empty string. A NULL name gives NULL,
    or an error when ``strict`` is set. No match gives NULL.
    """
    raw = F.col(campaign_nm) if isinstance(campaign_nm, str) else campaign_nm
    code = F.col(product_cd) if isinstance(product_cd, str) else product_cd
    name = F.lower(raw)
    code = F.coalesce(code, F.lit(""))
    expr = None
    for rule in rules:
        cond = _rule_condition(rule, name, raw, code)
        expr = F.when(cond, F.lit(rule.line)) if expr is None else expr.when(cond, F.lit(rule.line))
    expr = expr.otherwise(F.lit(None).cast("string"))
    if strict:
        return F.when(raw.isNull(), F.raise_error(F.lit("campaign name is NULL"))).otherwise(expr)
    return F.when(raw.isNull(), F.lit(None).cast("string")).otherwise(expr)
