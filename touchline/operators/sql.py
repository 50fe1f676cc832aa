"""Plain SQL statements of the attribution steps, for checking the DataFrame code.

Each constant is a standalone query over the input tables registered as
views under their own names. They state each step the direct way (range
joins, ``row_number`` over all candidate pairs), which is easy to read and
check but does not scale; the tests run them in DuckDB on small inputs and
compare the rows with the DataFrame operators.
"""

from __future__ import annotations

# Campaign classifier: product line of (campaign_nm, product_cd), first matching rule wins.
CLASSIFY_CASE = """CASE
    WHEN {name} IS NULL THEN NULL
    WHEN contains(lower({name}), ' dolphin ') OR contains(lower({name}), ' ps ')
         OR contains(lower({name}), ' dolphin+ps ') THEN 'dolphin'
    WHEN contains(lower({name}), ' casatka ') THEN 'casatka'
    WHEN contains(lower({name}), 'pills') OR contains(lower({name}), 'ln_')
         OR contains(lower({name}), 'top pills') THEN 'pills'
    WHEN contains(lower({name}), 'gepard') AND NOT contains(lower({name}), 'gepard_save')
         AND NOT contains(coalesce({code}, ''), 'gepard_saved') THEN 'gepard'
    WHEN contains(lower({name}), 'gepard_save') OR contains(coalesce({code}, ''), 'gepard_save') THEN 'gepard_saved'
    WHEN contains(lower({name}), 'monkey') THEN 'monkey'
    WHEN contains(lower({name}), 'alert') THEN 'No product'
    WHEN contains({name}, 'Giraffik') OR contains({name}, 'Rhinocerus') OR contains({name}, 'Lion')
         OR contains({name}, 'Cobra') THEN 'No product'
    ELSE NULL END"""

LINES_IN = "('dolphin', 'casatka', 'pills', 'gepard', 'monkey', 'gepard_saved')"

COMMUNICATION_COLS = """channel_cd, contact_history_status_cd, contact_id, ctrl_grp_flg, customer_id,
    delivery_status, participant_id, contact_dttm, branch_id, branch_nm, offer_id, campaign_cd,
    agree_resp, think_resp, delay_resp, sounded_resp, decline_resp, product_cd, product_name,
    campaign_nm, crm_prod_nm"""

# CTEs: eligible contacts through every enrichment step, app rows, communications.
COMMUNICATIONS_CTES = f"""
cwb AS (
  SELECT ch.channel_cd, ch.contact_history_status_cd, ch.contact_id, ch.ctrl_grp_flg, ch.customer_id,
         ch.delivery_status, ch.participant_id, ch.contact_dttm, b.branch_id, b.branch_nm
  FROM contact_history ch
  JOIN client_register r ON ch.customer_id = r.gold_customer_id
  LEFT JOIN branch_dict b ON r.branch_entity_id = b.branch_id
  WHERE ch.channel_cd IN ('telegramm', 'telepathy')),
cwo AS (
  SELECT cwb.*, co.offer_id, co.campaign_cd
  FROM cwb LEFT JOIN contact_offer co ON cwb.contact_id = co.contact_id),
cwr AS (
  SELECT cwo.*, cr.agree_resp, cr.think_resp, cr.delay_resp, cr.sounded_resp, cr.decline_resp
  FROM cwo LEFT JOIN customer_reaction cr
    ON cwo.offer_id = cr.offer_id AND cwo.customer_id = cr.gold_customer_id),
cwp AS (
  SELECT cwr.*, o.product_cd, p.product_name
  FROM cwr
  LEFT JOIN offer_dict o ON cwr.offer_id = o.offer_id
  LEFT JOIN product_dict p ON o.product_cd = p.product_cd),
cwc AS (
  SELECT cwp.*, c.campaign_nm
  FROM cwp LEFT JOIN (SELECT DISTINCT campaign_cd, campaign_nm FROM campaign_dict) c
    ON cwp.campaign_cd = c.campaign_cd),
camp_dict AS (
  SELECT campaign_nm, product_cd, {CLASSIFY_CASE.format(name='campaign_nm', code='product_cd')} AS crm_prod_nm
  FROM (SELECT DISTINCT campaign_nm, product_cd FROM cwc) pairs),
contact_comms AS (
  SELECT cwc.*, d.crm_prod_nm
  FROM cwc LEFT JOIN camp_dict d ON cwc.campaign_nm = d.campaign_nm AND cwc.product_cd = d.product_cd),
app_src AS (
  SELECT DISTINCT gold_customer_id, creation_dt, offer_id, product_cd, campaign_cd
  FROM app_offer_history WHERE product_cd <> 'Rejected' AND product_cd <> 'Convert'),
app_rows AS (
  SELECT 'mob_app' AS channel_cd, 'SENT' AS contact_history_status_cd,
         CAST(10000000000 + ROW_NUMBER() OVER (ORDER BY a.gold_customer_id NULLS LAST, a.creation_dt NULLS LAST,
              a.offer_id NULLS LAST, a.product_cd NULLS LAST, a.campaign_cd NULLS LAST,
              b.branch_id NULLS LAST, b.branch_nm NULLS LAST) AS BIGINT) AS contact_id,
         CAST(0 AS INTEGER) AS ctrl_grp_flg, a.gold_customer_id AS customer_id, 'SENT' AS delivery_status,
         CAST(NULL AS BIGINT) AS participant_id, a.creation_dt AS contact_dttm, b.branch_id, b.branch_nm,
         a.offer_id, a.campaign_cd, CAST(NULL AS INTEGER) AS agree_resp, CAST(NULL AS INTEGER) AS think_resp,
         CAST(NULL AS INTEGER) AS delay_resp, CAST(NULL AS INTEGER) AS sounded_resp,
         CAST(NULL AS INTEGER) AS decline_resp, a.product_cd, a.product_cd AS product_name,
         a.product_cd AS campaign_nm, 'No product' AS crm_prod_nm
  FROM app_src a
  LEFT JOIN client_register r ON a.gold_customer_id = r.gold_customer_id
  LEFT JOIN branch_dict b ON r.branch_entity_id = b.branch_id),
comms AS (
  SELECT {COMMUNICATION_COLS} FROM contact_comms
  UNION ALL
  SELECT {COMMUNICATION_COLS} FROM app_rows)"""

# CTE: both request sources in the canonical schema.
REQUESTS_CTE = """
requests AS (
  SELECT request_source AS crm_prod_nm, product_nm, customer_id AS client_id_in_response_table, request_id,
         request_dt, issue_id, issue_dt, TRY_CAST(start_dt AS TIMESTAMP) AS start_dt, issue_sum
  FROM product_request
  UNION ALL
  SELECT CASE WHEN upper(depo_product) = 'НАКОПИТЕЛЬНЫЙ' THEN 'gepard_saved' ELSE 'gepard' END,
         depo_product, customer_id, depo_request_id, request_dt, issue_id, issue_dt,
         TRY_CAST(start_dt AS TIMESTAMP), issue_sum
  FROM deposit_request WHERE depo_product IS NOT NULL)"""

# CTEs: candidate pairs by range join, last touch by row_number, join back, bulk contacts.
ATTRIBUTION_CTES = f"""
lc AS (SELECT * FROM comms WHERE crm_prod_nm IN {LINES_IN}),
pairs AS (
  SELECT c.crm_prod_nm, c.contact_id, c.offer_id, c.channel_cd, c.customer_id, c.contact_dttm,
         r.request_id, r.request_dt, r.issue_id, r.issue_dt, r.issue_sum, r.product_nm,
         r.client_id_in_response_table, r.start_dt
  FROM lc c JOIN requests r
    ON c.crm_prod_nm = r.crm_prod_nm AND c.customer_id = r.client_id_in_response_table
   AND ((c.channel_cd = 'telegramm'
         AND r.request_dt >= CAST(CAST(c.contact_dttm AS DATE) AS TIMESTAMP)
         AND r.request_dt < CAST(CAST(c.contact_dttm AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY)
     OR (c.channel_cd IN ('telepathy', 'mob_app')
         AND r.request_dt >= CAST(CAST(c.contact_dttm AS DATE) AS TIMESTAMP)
         AND r.request_dt < CAST(CAST(c.contact_dttm AS DATE) AS TIMESTAMP) + INTERVAL 7 DAY))),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY crm_prod_nm, request_id ORDER BY
           contact_dttm DESC NULLS LAST, contact_id DESC NULLS LAST, offer_id DESC NULLS LAST,
           customer_id DESC NULLS LAST, channel_cd DESC NULLS LAST, request_dt DESC NULLS LAST,
           issue_id DESC NULLS LAST, issue_dt DESC NULLS LAST, issue_sum DESC NULLS LAST,
           product_nm DESC NULLS LAST, client_id_in_response_table DESC NULLS LAST,
           start_dt DESC NULLS LAST) AS rn
  FROM pairs),
winners AS (SELECT * FROM ranked WHERE rn = 1),
attached AS (
  SELECT c.crm_prod_nm, c.channel_cd, c.campaign_nm, c.customer_id, c.contact_id, c.offer_id, c.contact_dttm,
         w.client_id_in_response_table, w.product_nm, w.request_id, w.request_dt, w.issue_id, w.issue_dt,
         w.start_dt, w.issue_sum
  FROM lc c LEFT JOIN winners w
    ON c.crm_prod_nm = w.crm_prod_nm
   AND ((c.contact_id = w.contact_id AND c.offer_id = w.offer_id)
     OR (c.customer_id = w.customer_id AND c.contact_id = w.contact_id AND c.channel_cd = 'mob_app'))),
counted AS (
  SELECT a.crm_prod_nm, a.channel_cd, a.campaign_nm, a.customer_id, a.contact_id, a.offer_id, a.contact_dttm,
         a.client_id_in_response_table, a.product_nm, a.request_id, a.request_dt, a.issue_id, a.issue_dt,
         a.start_dt, a.issue_sum, COUNT(b.contact_dt) AS cnt
  FROM attached a LEFT JOIN batch_contact b
    ON a.crm_prod_nm = b.crm_prod_nm AND a.customer_id = b.customer_id
   AND a.contact_dttm < b.contact_dt AND (b.contact_dt < a.request_dt OR a.request_dt IS NULL)
  GROUP BY ALL),
responses AS (
  SELECT crm_prod_nm, channel_cd, campaign_nm, customer_id, contact_id, offer_id, contact_dttm,
         client_id_in_response_table, product_nm, request_id, request_dt, issue_id, issue_dt, start_dt,
         CAST(CAST(issue_sum AS VARCHAR) AS DECIMAL(25,2)) AS issue_sum,
         CAST(cnt AS BIGINT) AS cnt_batch_contacts_after
  FROM counted),
summary AS (
  SELECT customer_id, offer_id, contact_id, COUNT(request_id) AS request_cnt, COUNT(issue_id) AS issue_cnt,
         MIN(request_dt) AS request_dt, MIN(issue_dt) AS issue_dt,
         CAST(SUM(issue_sum) AS DECIMAL(35,2)) AS issue_sum,
         CAST(SUM(cnt_batch_contacts_after) AS BIGINT) AS cnt_batch_contacts_after
  FROM responses GROUP BY customer_id, offer_id, contact_id),
report AS (
  SELECT c.channel_cd, c.contact_history_status_cd, c.contact_id, c.ctrl_grp_flg, c.customer_id,
         c.delivery_status, c.participant_id, c.contact_dttm, c.branch_id, c.branch_nm, c.offer_id,
         c.campaign_cd, c.agree_resp, c.think_resp, c.delay_resp, c.sounded_resp, c.decline_resp,
         c.product_cd, c.product_name, c.campaign_nm, c.crm_prod_nm, s.request_cnt, s.issue_cnt,
         s.request_dt, s.issue_dt, s.issue_sum, s.cnt_batch_contacts_after
  FROM comms c LEFT JOIN summary s
    ON c.customer_id = s.customer_id AND c.offer_id = s.offer_id AND c.contact_id = s.contact_id)"""

PIPELINE_CTES = f"WITH {COMMUNICATIONS_CTES},{REQUESTS_CTE},{ATTRIBUTION_CTES}\n"

# Requests with the kids/adult product-name filters on dolphin and casatka.
NAME_FILTERED_REQUESTS_CTE = (
    REQUESTS_CTE.replace("requests AS (", "all_requests AS (")
    + """,
requests AS (
  SELECT * FROM all_requests WHERE crm_prod_nm NOT IN ('dolphin', 'casatka')
    OR (crm_prod_nm = 'dolphin' AND contains(upper(product_nm), upper('малыш')))
    OR (crm_prod_nm = 'casatka' AND contains(upper(product_nm), upper('взрослый'))))"""
)

CONTACTS_WITH_BRANCH_SQL = f"WITH {COMMUNICATIONS_CTES}\nSELECT * FROM cwb"
CONTACTS_WITH_OFFERS_SQL = f"WITH {COMMUNICATIONS_CTES}\nSELECT * FROM cwo"
CONTACTS_WITH_REACTIONS_SQL = f"WITH {COMMUNICATIONS_CTES}\nSELECT * FROM cwr"
CONTACTS_WITH_PRODUCTS_SQL = (
    f"WITH {COMMUNICATIONS_CTES}\nSELECT contact_id, customer_id, channel_cd, contact_dttm, offer_id, campaign_cd,"
    " product_cd, product_name FROM cwp"
)
CONTACTS_WITH_CAMPAIGNS_SQL = (
    f"WITH {COMMUNICATIONS_CTES}\nSELECT contact_id, customer_id, offer_id, campaign_cd, product_cd, campaign_nm FROM cwc"
)
CAMPAIGN_DICTIONARY_SQL = f"WITH {COMMUNICATIONS_CTES}\nSELECT * FROM camp_dict"
CAMPAIGN_NAME_LINES_SQL = (
    f"SELECT campaign_cd, campaign_nm, {CLASSIFY_CASE.format(name='campaign_nm', code='NULL')} AS crm_prod_nm "
    "FROM (SELECT DISTINCT campaign_cd, campaign_nm FROM campaign_dict) c"
)
OFFERS_IN_USE_SQL = (
    "SELECT offer_id, participant_id, product_cd FROM offer_dict "
    "WHERE offer_id IN (SELECT offer_id FROM contact_offer WHERE offer_id IS NOT NULL)"
)
APP_CONTACTS_SQL = f"WITH {COMMUNICATIONS_CTES}\nSELECT {COMMUNICATION_COLS} FROM app_rows"
COMMUNICATIONS_SQL = f"WITH {COMMUNICATIONS_CTES}\nSELECT * FROM comms"
HARMONIZED_REQUESTS_SQL = f"WITH {REQUESTS_CTE}\nSELECT * FROM requests"
NAME_FILTERED_REQUESTS_SQL = (
    f"WITH {REQUESTS_CTE}\nSELECT * FROM requests WHERE crm_prod_nm NOT IN ('dolphin', 'casatka')"
    " OR (crm_prod_nm = 'dolphin' AND contains(upper(product_nm), upper('малыш')))"
    " OR (crm_prod_nm = 'casatka' AND contains(upper(product_nm), upper('взрослый')))"
)
RESPONSE_CANDIDATES_SQL = (
    PIPELINE_CTES + "SELECT crm_prod_nm, contact_id, offer_id, channel_cd, customer_id, contact_dttm, request_id,"
    " request_dt, issue_id FROM pairs"
)
LAST_TOUCH_SQL = (
    PIPELINE_CTES
    + "SELECT crm_prod_nm, request_id, contact_id, offer_id, channel_cd, customer_id, contact_dttm FROM winners"
)
ATTACHED_RESPONSES_SQL = PIPELINE_CTES + "SELECT * FROM attached"
RESPONSES_SQL = PIPELINE_CTES + "SELECT * FROM responses"
RESPONSE_SUMMARY_SQL = PIPELINE_CTES + "SELECT * FROM summary"
REPORT_SQL = PIPELINE_CTES + "SELECT * FROM report"
NAME_FILTERED_REPORT_SQL = (
    f"WITH {COMMUNICATIONS_CTES},{NAME_FILTERED_REQUESTS_CTE},{ATTRIBUTION_CTES}\n" + "SELECT * FROM report"
)
