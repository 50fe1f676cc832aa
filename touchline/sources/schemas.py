"""Declared schemas of the CRM input tables.

Ids are ``bigint``, reaction and control flags ``int``, times ``timestamp_ntz``
(no time zone is ever attached to CRM times) and amounts ``double``. None of
the tables has a key or a NOT NULL column, so every field is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CONTACT_HISTORY = _schema(
    ("channel_cd", _S),
    ("contact_id", _L),
    ("contact_history_status_cd", _S),
    ("contact_dttm", _TS),
    ("ctrl_grp_flg", _I),
    ("customer_id", _L),
    ("delivery_status", _S),
    ("participant_id", _L),
)

CONTACT_OFFER = _schema(("contact_id", _L), ("offer_id", _L), ("campaign_cd", _S))

CUSTOMER_REACTION = _schema(
    ("offer_id", _L),
    ("gold_customer_id", _L),
    ("agree_resp", _I),
    ("think_resp", _I),
    ("delay_resp", _I),
    ("sounded_resp", _I),
    ("decline_resp", _I),
)

OFFER_DICT = _schema(("offer_id", _L), ("participant_id", _L), ("product_cd", _S))

PRODUCT_DICT = _schema(("product_cd", _S), ("product_name", _S))

CAMPAIGN_DICT = _schema(("campaign_cd", _S), ("campaign_nm", _S))

CLIENT_REGISTER = _schema(("gold_customer_id", _L), ("branch_entity_id", _L))

BRANCH_DICT = _schema(("branch_id", _L), ("branch_nm", _S))

APP_OFFER_HISTORY = _schema(
    ("gold_customer_id", _L),
    ("creation_dt", _TS),
    ("offer_id", _L),
    ("product_cd", _S),
    ("campaign_cd", _S),
)

BATCH_CONTACT = _schema(("customer_id", _L), ("contact_dt", _TS), ("crm_prod_nm", _S))

PRODUCT_REQUEST = _schema(
    ("request_source", _S),
    ("product_nm", _S),
    ("customer_id", _L),
    ("request_id", _L),
    ("request_dt", _TS),
    ("issue_id", _L),
    ("issue_dt", _TS),
    ("start_dt", _S),
    ("issue_sum", _D),
)

DEPOSIT_REQUEST = _schema(
    ("depo_product", _S),
    ("customer_id", _L),
    ("depo_request_id", _L),
    ("request_dt", _TS),
    ("issue_id", _L),
    ("issue_dt", _TS),
    ("start_dt", _S),
    ("issue_sum", _D),
)

CAMPAIGN_PRODUCTS = _schema(("campaign_nm", _S), ("product_cd", _S), ("crm_prod_nm", _S))

# Canonical request schema shared by all request sources after harmonisation.
CANONICAL_REQUEST = _schema(
    ("crm_prod_nm", _S),
    ("product_nm", _S),
    ("client_id_in_response_table", _L),
    ("request_id", _L),
    ("request_dt", _TS),
    ("issue_id", _L),
    ("issue_dt", _TS),
    ("start_dt", _TS),
    ("issue_sum", _D),
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "contact_history": CONTACT_HISTORY,
    "contact_offer": CONTACT_OFFER,
    "customer_reaction": CUSTOMER_REACTION,
    "offer_dict": OFFER_DICT,
    "product_dict": PRODUCT_DICT,
    "campaign_dict": CAMPAIGN_DICT,
    "client_register": CLIENT_REGISTER,
    "branch_dict": BRANCH_DICT,
    "app_offer_history": APP_OFFER_HISTORY,
    "batch_contact": BATCH_CONTACT,
    "product_request": PRODUCT_REQUEST,
    "deposit_request": DEPOSIT_REQUEST,
}

# Result tables. Their schemas are declared too, so that a stored table can be read back whatever
# rows it has: without rows, Parquet files say nothing about their columns.
COMMUNICATIONS = _schema(
    ("channel_cd", _S),
    ("contact_history_status_cd", _S),
    ("contact_id", _L),
    ("ctrl_grp_flg", _I),
    ("customer_id", _L),
    ("delivery_status", _S),
    ("participant_id", _L),
    ("contact_dttm", _TS),
    ("branch_id", _L),
    ("branch_nm", _S),
    ("offer_id", _L),
    ("campaign_cd", _S),
    ("agree_resp", _I),
    ("think_resp", _I),
    ("delay_resp", _I),
    ("sounded_resp", _I),
    ("decline_resp", _I),
    ("product_cd", _S),
    ("product_name", _S),
    ("campaign_nm", _S),
    ("crm_prod_nm", _S),
)
RESPONSES = _schema(
    ("crm_prod_nm", _S),
    ("channel_cd", _S),
    ("campaign_nm", _S),
    ("customer_id", _L),
    ("contact_id", _L),
    ("offer_id", _L),
    ("contact_dttm", _TS),
    ("client_id_in_response_table", _L),
    ("product_nm", _S),
    ("request_id", _L),
    ("request_dt", _TS),
    ("issue_id", _L),
    ("issue_dt", _TS),
    ("start_dt", _TS),
    ("issue_sum", T.DecimalType(25, 2)),
    ("cnt_batch_contacts_after", _L),
)
REPORT = T.StructType(
    [
        *COMMUNICATIONS,
        *_schema(
            ("request_cnt", _L),
            ("issue_cnt", _L),
            ("request_dt", _TS),
            ("issue_dt", _TS),
            ("issue_sum", T.DecimalType(35, 2)),
            ("cnt_batch_contacts_after", _L),
        ),
    ]
)
