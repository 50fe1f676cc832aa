"""Request sources mapped onto one canonical request schema.

Each source system names its columns differently. A :class:`RequestSource`
says which physical column feeds each canonical column and how a row gets its
product line, so a new source is a new mapping, not new code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.config import REQUEST_NAME_FILTERS, SAVINGS_DEPOSIT_NAME

CANONICAL_COLUMNS = [
    "crm_prod_nm",
    "product_nm",
    "client_id_in_response_table",
    "request_id",
    "request_dt",
    "issue_id",
    "issue_dt",
    "start_dt",
    "issue_sum",
]


@dataclass(frozen=True)
class RequestSource:
    """How one source table maps onto the canonical request columns.

    ``columns`` maps canonical name to source column. ``line`` computes the
    product line of a row; rows where it is NULL are dropped.
    """

    table: str
    columns: Mapping[str, str]
    line: Callable[[], Column]

    def canonical(self, df: DataFrame, strict_start_dt: bool = False) -> DataFrame:
        m = self.columns
        start = F.col(m["start_dt"])
        start = start.cast("timestamp_ntz") if strict_start_dt else start.try_cast("timestamp_ntz")
        out = df.select(
            self.line().alias("crm_prod_nm"),
            F.col(m["product_nm"]).cast("string").alias("product_nm"),
            F.col(m["client_id_in_response_table"]).cast("bigint").alias("client_id_in_response_table"),
            F.col(m["request_id"]).cast("bigint").alias("request_id"),
            F.col(m["request_dt"]).cast("timestamp_ntz").alias("request_dt"),
            F.col(m["issue_id"]).cast("bigint").alias("issue_id"),
            F.col(m["issue_dt"]).cast("timestamp_ntz").alias("issue_dt"),
            start.alias("start_dt"),
            F.col(m["issue_sum"]).cast("double").alias("issue_sum"),
        )
        return out.filter(F.col("crm_prod_nm").isNotNull())


def _savings_or_term() -> Column:
    # A deposit named as savings (upper-cased, exact) is gepard_saved; any other named deposit is gepard.
    depo = F.col("depo_product")
    return (
        F.when(F.upper(depo) == F.lit(SAVINGS_DEPOSIT_NAME), F.lit("gepard_saved"))
        .when(depo.isNotNull(), F.lit("gepard"))
        .otherwise(F.lit(None).cast("string"))
    )


# The stacked product request table of the four product systems; the line is the source system.
PRODUCT_REQUEST_SOURCE = RequestSource(
    table="product_request",
    columns={
        "product_nm": "product_nm",
        "client_id_in_response_table": "customer_id",
        "request_id": "request_id",
        "request_dt": "request_dt",
        "issue_id": "issue_id",
        "issue_dt": "issue_dt",
        "start_dt": "start_dt",
        "issue_sum": "issue_sum",
    },
    line=lambda: F.col("request_source"),
)

# Deposit requests, split into savings (gepard_saved) and other deposits (gepard).
DEPOSIT_REQUEST_SOURCE = RequestSource(
    table="deposit_request",
    columns={
        "product_nm": "depo_product",
        "client_id_in_response_table": "customer_id",
        "request_id": "depo_request_id",
        "request_dt": "request_dt",
        "issue_id": "issue_id",
        "issue_dt": "issue_dt",
        "start_dt": "start_dt",
        "issue_sum": "issue_sum",
    },
    line=_savings_or_term,
)


def harmonize_sources(sources: Iterable[tuple[RequestSource, DataFrame]], strict_start_dt: bool = False) -> DataFrame:
    """The requests of one or more sources in the canonical schema, tagged with their product line.

    ``start_dt`` text becomes a timestamp (a bare date is midnight); text that is no date
    becomes NULL unless ``strict_start_dt`` asks for an error. The same request id in two
    lines stays two requests.
    """
    parts = [source.canonical(rows, strict_start_dt) for source, rows in sources]
    return reduce(DataFrame.unionByName, parts).select(*CANONICAL_COLUMNS)


def harmonize_requests(
    product_requests: DataFrame,
    deposit_requests: DataFrame,
    strict_start_dt: bool = False,
) -> DataFrame:
    """Product and deposit requests in the canonical schema.

    One output row per input row; deposit rows with no product name are dropped.
    """
    sources = [(PRODUCT_REQUEST_SOURCE, product_requests), (DEPOSIT_REQUEST_SOURCE, deposit_requests)]
    return harmonize_sources(sources, strict_start_dt)


def filter_requests_by_name(requests: DataFrame, filters: Mapping[str, str] = REQUEST_NAME_FILTERS) -> DataFrame:
    """Keep a line's requests only when the product name contains its marker word (any case).

    Lines without a filter pass unchanged; filtered lines drop NULL names.
    """
    keep = None
    for line, word in filters.items():
        cond = (F.col("crm_prod_nm") == F.lit(line)) & F.coalesce(
            F.upper(F.col("product_nm")).contains(F.upper(F.lit(word))), F.lit(False)
        )
        keep = cond if keep is None else keep | cond
    unfiltered = ~F.col("crm_prod_nm").isin(*filters.keys())
    return requests.filter(unfiltered | keep if keep is not None else F.lit(True))
