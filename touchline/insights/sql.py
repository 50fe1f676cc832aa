"""Plain SQL statements of the analytic and quality views, for checking the DataFrame code.

Standalone queries over the input tables registered as views under their
own names (DuckDB dialect). Views over the report reuse the pipeline CTEs
of :mod:`touchline.operators.sql`.
"""

from __future__ import annotations

from touchline.operators.sql import CLASSIFY_CASE, COMMUNICATIONS_CTES, LINES_IN, PIPELINE_CTES, REQUESTS_CTE

CHANNEL_DAILY_CONTACTS_SQL = """
SELECT CAST(contact_dttm AS DATE) AS contact_date, channel_cd, COUNT(*) AS contact_rows,
       COUNT(DISTINCT contact_id) AS contacts, COUNT(DISTINCT customer_id) AS customers
FROM contact_history GROUP BY 1, 2"""

CHANNEL_MIX_PER_CUSTOMER_SQL = """
SELECT customer_id, channel_cd, COUNT(DISTINCT contact_id) AS contacts, MIN(contact_dttm) AS first_dttm,
       MAX(contact_dttm) AS last_dttm
FROM contact_history WHERE customer_id IS NOT NULL GROUP BY 1, 2"""

CONTACT_FREQUENCY_HISTOGRAM_SQL = """
SELECT n_contacts, COUNT(*) AS customers FROM (
  SELECT customer_id, COUNT(DISTINCT contact_id) AS n_contacts
  FROM contact_history WHERE customer_id IS NOT NULL GROUP BY 1) t
GROUP BY 1"""

DELIVERY_STATUS_BREAKDOWN_SQL = """
SELECT channel_cd, delivery_status, COUNT(*) AS contact_rows,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY channel_cd) AS share
FROM contact_history GROUP BY 1, 2"""

LAST_CONTACT_PER_CUSTOMER_SQL = """
SELECT customer_id, contact_id, contact_dttm, channel_cd FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY contact_dttm DESC NULLS LAST,
         contact_id DESC NULLS LAST, channel_cd DESC NULLS LAST) AS rn
  FROM contact_history WHERE customer_id IS NOT NULL) t WHERE rn = 1"""

DUPLICATE_CONTACT_ROWS_SQL = """
SELECT channel_cd, contact_id, contact_history_status_cd, contact_dttm, ctrl_grp_flg, customer_id,
       delivery_status, participant_id, COUNT(*) AS copies
FROM contact_history GROUP BY ALL HAVING COUNT(*) >= 2"""

CAMPAIGN_CODE_CONFLICTS_SQL = """
SELECT campaign_cd,
       CAST(COUNT(DISTINCT campaign_nm) + MAX(CASE WHEN campaign_nm IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_names,
       list_sort(list_distinct(list(campaign_nm) FILTER (WHERE campaign_nm IS NOT NULL))) AS names
FROM campaign_dict GROUP BY 1
HAVING COUNT(DISTINCT campaign_nm) + MAX(CASE WHEN campaign_nm IS NULL THEN 1 ELSE 0 END) >= 2"""

CAMPAIGN_OVERLAP_SQL = f"""WITH {COMMUNICATIONS_CTES},
reach AS (SELECT DISTINCT campaign_cd, customer_id FROM cwo
          WHERE campaign_cd IS NOT NULL AND customer_id IS NOT NULL),
sizes AS (SELECT campaign_cd, COUNT(*) AS n FROM reach GROUP BY 1)
SELECT a.campaign_cd AS campaign_a, b.campaign_cd AS campaign_b, COUNT(*) AS shared_customers,
       MIN(sa.n) AS customers_a, MIN(sb.n) AS customers_b
FROM reach a JOIN reach b ON a.customer_id = b.customer_id AND a.campaign_cd < b.campaign_cd
JOIN sizes sa ON sa.campaign_cd = a.campaign_cd JOIN sizes sb ON sb.campaign_cd = b.campaign_cd
GROUP BY 1, 2"""

REACTION_SUMMARY_BY_CAMPAIGN_SQL = f"""WITH {COMMUNICATIONS_CTES}
SELECT campaign_cd, COUNT(*) AS offer_rows,
       COUNT(CASE WHEN agree_resp IS NOT NULL OR think_resp IS NOT NULL OR delay_resp IS NOT NULL
                   OR sounded_resp IS NOT NULL OR decline_resp IS NOT NULL THEN 1 END) AS with_reaction,
       CAST(COALESCE(SUM(agree_resp), 0) AS BIGINT) AS agree, CAST(COALESCE(SUM(think_resp), 0) AS BIGINT) AS think,
       CAST(COALESCE(SUM(delay_resp), 0) AS BIGINT) AS delay,
       CAST(COALESCE(SUM(sounded_resp), 0) AS BIGINT) AS sounded,
       CAST(COALESCE(SUM(decline_resp), 0) AS BIGINT) AS decline
FROM cwr WHERE offer_id IS NOT NULL GROUP BY 1"""

UNCLASSIFIED_CAMPAIGNS_SQL = f"""WITH {COMMUNICATIONS_CTES}
SELECT d.campaign_nm, d.product_cd,
       (SELECT COUNT(*) FROM contact_comms c WHERE c.campaign_nm IS NOT DISTINCT FROM d.campaign_nm
          AND c.product_cd IS NOT DISTINCT FROM d.product_cd) AS comm_rows
FROM camp_dict d WHERE d.crm_prod_nm IS NULL"""

CAMPAIGN_RESPONSE_RATES_SQL = (
    PIPELINE_CTES
    + """SELECT campaign_cd, campaign_nm, crm_prod_nm, COUNT(*) AS comm_rows,
       COUNT(CASE WHEN request_cnt > 0 THEN 1 END) AS responding_rows,
       CAST(SUM(request_cnt) AS BIGINT) AS request_cnt, CAST(SUM(issue_cnt) AS BIGINT) AS issue_cnt,
       CAST(SUM(issue_sum) AS DECIMAL(38,2)) AS issue_sum,
       CAST(COUNT(CASE WHEN request_cnt > 0 THEN 1 END) AS DOUBLE) / COUNT(*) AS response_rate
FROM report GROUP BY 1, 2, 3"""
)

CONTROL_GROUP_UPLIFT_SQL = (
    PIPELINE_CTES
    + f"""SELECT crm_prod_nm, campaign_cd, contacts_target, responders_target, contacts_control, responders_control,
       rate_target, rate_control, rate_target - rate_control AS uplift
FROM (SELECT *, CASE WHEN contacts_target > 0 THEN CAST(responders_target AS DOUBLE) / contacts_target END AS rate_target,
             CASE WHEN contacts_control > 0 THEN CAST(responders_control AS DOUBLE) / contacts_control END AS rate_control
      FROM (SELECT crm_prod_nm, campaign_cd,
                   COUNT(DISTINCT CASE WHEN ctrl_grp_flg = 0 THEN contact_id END) AS contacts_target,
                   COUNT(DISTINCT CASE WHEN ctrl_grp_flg = 0 AND request_cnt > 0 THEN contact_id END) AS responders_target,
                   COUNT(DISTINCT CASE WHEN ctrl_grp_flg = 1 THEN contact_id END) AS contacts_control,
                   COUNT(DISTINCT CASE WHEN ctrl_grp_flg = 1 AND request_cnt > 0 THEN contact_id END) AS responders_control
            FROM report WHERE crm_prod_nm IN {LINES_IN} AND ctrl_grp_flg IN (0, 1) GROUP BY 1, 2) g) r"""
)

TOP_CAMPAIGNS_BY_ISSUE_SUM_SQL = (
    PIPELINE_CTES
    + f"""SELECT crm_prod_nm, CAST(rank_no AS INTEGER) AS rank_no, campaign_nm, issue_total FROM (
  SELECT crm_prod_nm, campaign_nm, issue_total,
         ROW_NUMBER() OVER (PARTITION BY crm_prod_nm ORDER BY issue_total DESC, campaign_nm ASC NULLS LAST) AS rank_no
  FROM (SELECT crm_prod_nm, campaign_nm, CAST(SUM(issue_sum) AS DECIMAL(38,2)) AS issue_total
        FROM report WHERE crm_prod_nm IN {LINES_IN} AND issue_sum IS NOT NULL GROUP BY 1, 2) t) r
WHERE rank_no <= 10"""
)

MONTHLY_LINE_TOTALS_SQL = f"""WITH {REQUESTS_CTE}
SELECT crm_prod_nm, CAST(date_trunc('month', request_dt) AS DATE) AS request_month, COUNT(*) AS request_rows,
       COUNT(DISTINCT request_id) AS requests, COUNT(DISTINCT issue_id) AS issues, SUM(issue_sum) AS issue_sum
FROM requests GROUP BY 1, 2"""

REQUEST_ISSUE_LAG_SQL = f"""WITH {REQUESTS_CTE},
lags AS (SELECT crm_prod_nm, CAST(date_diff('microsecond', request_dt, issue_dt) AS DOUBLE) / 86400000000.0 AS lag
         FROM requests WHERE request_dt IS NOT NULL AND issue_dt IS NOT NULL)
SELECT crm_prod_nm, COUNT(*) AS issued_rows, COUNT(CASE WHEN lag < 0 THEN 1 END) AS negative_rows,
       MIN(lag) AS min_lag, MAX(lag) AS max_lag, AVG(lag) AS mean_lag
FROM lags GROUP BY 1"""

OPEN_REQUESTS_SQL = f"""WITH {REQUESTS_CTE},
per AS (SELECT crm_prod_nm, request_id, COUNT(issue_id) = 0 AS is_open, MIN(request_dt) AS first_dt
        FROM requests WHERE request_id IS NOT NULL GROUP BY 1, 2)
SELECT crm_prod_nm, COUNT(*) AS requests, COUNT(CASE WHEN is_open THEN 1 END) AS open_requests,
       MIN(CASE WHEN is_open THEN first_dt END) AS oldest_open_dt
FROM per GROUP BY 1"""

REQUEST_QUALITY_ISSUES_SQL = f"""WITH {REQUESTS_CTE}
SELECT crm_prod_nm, COUNT(*) AS rows, COUNT(CASE WHEN request_id IS NULL THEN 1 END) AS null_request_id,
       COUNT(CASE WHEN client_id_in_response_table IS NULL THEN 1 END) AS null_customer,
       COUNT(CASE WHEN issue_dt < request_dt THEN 1 END) AS issue_before_request,
       COUNT(CASE WHEN issue_id IS NOT NULL AND issue_sum IS NULL THEN 1 END) AS issued_no_amount,
       COUNT(CASE WHEN issue_sum < 0 THEN 1 END) AS negative_amount,
       COUNT(CASE WHEN length(rtrim(split_part(split_part(printf('%.14e', issue_sum), 'e', 1), '.', 2), '0'))
                       - CAST(split_part(printf('%.14e', issue_sum), 'e', 2) AS INTEGER) > 2 THEN 1 END) AS sub_cent_amount
FROM requests GROUP BY 1"""

DUPLICATE_REQUEST_IDS_SQL = f"""WITH {REQUESTS_CTE}
SELECT crm_prod_nm, request_id, COUNT(*) AS n_rows, COUNT(DISTINCT issue_id) AS n_issue_ids,
       COUNT(DISTINCT (crm_prod_nm, product_nm, client_id_in_response_table, request_id, request_dt, issue_id,
                       issue_dt, start_dt, issue_sum)) = 1 AS identical
FROM requests WHERE request_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 2"""

UNATTRIBUTED_REQUESTS_SQL = (
    PIPELINE_CTES
    + """SELECT r.* FROM requests r
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.crm_prod_nm = r.crm_prod_nm
                  AND w.request_id IS NOT DISTINCT FROM r.request_id)"""
)

_HOURS_CTE = """,
hours AS (
  SELECT r.crm_prod_nm, w.channel_cd,
         CAST(date_diff('microsecond', w.contact_dttm, r.request_dt) AS DOUBLE) / 3600000000.0 AS h
  FROM winners w JOIN requests r ON w.crm_prod_nm = r.crm_prod_nm AND w.request_id = r.request_id
  WHERE w.request_id IS NOT NULL AND r.request_dt IS NOT NULL)
"""

TIME_TO_REQUEST_STATS_SQL = (
    PIPELINE_CTES.rstrip()
    + _HOURS_CTE
    + """SELECT crm_prod_nm, channel_cd, COUNT(*) AS n, MIN(h) AS min_h, MAX(h) AS max_h, AVG(h) AS mean_h,
       quantile_disc(h, 0.5) AS median_h
FROM hours GROUP BY 1, 2"""
)

RESPONSE_WINDOW_BY_HOUR_SQL = (
    PIPELINE_CTES.rstrip()
    + _HOURS_CTE
    + """SELECT crm_prod_nm, channel_cd, hour, requests,
       CAST(requests AS DOUBLE) / SUM(requests) OVER (PARTITION BY crm_prod_nm, channel_cd) AS share,
       CAST(SUM(requests) OVER (PARTITION BY crm_prod_nm, channel_cd ORDER BY hour
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / SUM(requests) OVER (PARTITION BY crm_prod_nm, channel_cd) AS cumulative_share
FROM (SELECT crm_prod_nm, channel_cd, CAST(floor(h) AS BIGINT) AS hour, COUNT(*) AS requests
      FROM hours GROUP BY 1, 2, 3) t"""
)

CONTACT_FATIGUE_CURVE_SQL = (
    PIPELINE_CTES.rstrip()
    + f""",
sent AS (
  SELECT DISTINCT crm_prod_nm, customer_id, contact_id, contact_dttm FROM comms
  WHERE crm_prod_nm IN {LINES_IN} AND contact_dttm IS NOT NULL),
touched AS (
  SELECT customer_id, t FROM (SELECT DISTINCT customer_id, contact_id, contact_dttm AS t FROM contact_history) h
  UNION ALL
  SELECT customer_id, t FROM (SELECT DISTINCT customer_id, crm_prod_nm, contact_dt AS t FROM batch_contact) b),
with_prior AS (
  SELECT s.crm_prod_nm, s.customer_id, s.contact_id, s.contact_dttm, COUNT(p.t) AS prior_contacts
  FROM sent s LEFT JOIN touched p ON p.customer_id = s.customer_id
   AND p.t >= s.contact_dttm - INTERVAL 168 HOURS AND p.t < s.contact_dttm
  GROUP BY ALL)
SELECT crm_prod_nm, prior_contacts, COUNT(*) AS contacts,
       CAST(COUNT(*) FILTER (won) AS BIGINT) AS responding,
       COUNT(*) FILTER (won) / COUNT(*) AS response_rate
FROM (SELECT c.*, EXISTS (SELECT 1 FROM winners w WHERE w.crm_prod_nm = c.crm_prod_nm
        AND w.customer_id = c.customer_id AND w.contact_dttm = c.contact_dttm
        AND w.contact_id IS NOT DISTINCT FROM c.contact_id) AS won FROM with_prior c) x
GROUP BY 1, 2"""
)

WINDOW_LENGTH_SENSITIVITY_SQL = (
    PIPELINE_CTES.rstrip()
    + f""",
grid AS (SELECT l.crm_prod_nm, CAST(n.window_days AS INTEGER) AS window_days
         FROM (SELECT unnest(['dolphin', 'casatka', 'pills', 'gepard', 'monkey', 'gepard_saved']) AS crm_prod_nm) l,
              (SELECT unnest(range(1, 15)) AS window_days) n),
matched AS (
  SELECT g.window_days, g.crm_prod_nm, r.request_id, r.client_id_in_response_table
  FROM grid g
  JOIN requests r ON r.crm_prod_nm = g.crm_prod_nm
  JOIN lc c ON c.crm_prod_nm = r.crm_prod_nm AND c.customer_id = r.client_id_in_response_table
   AND c.channel_cd IN ('telegramm', 'telepathy', 'mob_app')
   AND r.request_dt >= CAST(CAST(c.contact_dttm AS DATE) AS TIMESTAMP)
   AND r.request_dt < CAST(CAST(c.contact_dttm AS DATE) AS TIMESTAMP) + g.window_days * INTERVAL 1 DAY)
SELECT g.window_days, g.crm_prod_nm,
       COUNT(DISTINCT COALESCE(CAST(m.request_id AS VARCHAR), '<null>')) FILTER (WHERE m.crm_prod_nm IS NOT NULL) AS credited,
       COUNT(DISTINCT m.client_id_in_response_table) AS customers
FROM grid g LEFT JOIN matched m ON m.window_days = g.window_days AND m.crm_prod_nm = g.crm_prod_nm
GROUP BY 1, 2"""
)

BRANCH_ISSUE_TOTALS_SQL = (
    PIPELINE_CTES
    + """SELECT branch_id, branch_nm, COUNT(*) AS comm_rows, CAST(SUM(request_cnt) AS BIGINT) AS request_cnt,
       CAST(SUM(issue_cnt) AS BIGINT) AS issue_cnt, CAST(SUM(issue_sum) AS DECIMAL(38,2)) AS issue_sum
FROM report GROUP BY 1, 2"""
)

REPORT_LINE_CHANNEL_ROLLUP_SQL = (
    PIPELINE_CTES
    + """SELECT CASE grouping(crm_prod_nm, channel_cd) WHEN 0 THEN 'pair' WHEN 1 THEN 'line' ELSE 'all' END AS level,
       crm_prod_nm, channel_cd, COUNT(*) AS rows, CAST(SUM(request_cnt) AS BIGINT) AS request_cnt,
       CAST(SUM(issue_cnt) AS BIGINT) AS issue_cnt, CAST(SUM(issue_sum) AS DECIMAL(38,2)) AS issue_sum
FROM report GROUP BY ROLLUP (crm_prod_nm, channel_cd)"""
)

REPORT_RECONCILIATION_SQL = (
    PIPELINE_CTES
    + """SELECT (SELECT COUNT(*) FROM comms) AS communications_rows, (SELECT COUNT(*) FROM report) AS report_rows,
       (SELECT COUNT(*) FROM winners) AS credited_requests,
       (SELECT COUNT(*) FROM responses WHERE request_id IS NOT NULL) AS response_request_rows,
       (SELECT COUNT(*) FROM report WHERE request_cnt IS NULL) AS null_metric_rows,
       (SELECT COUNT(*) FROM comms) = (SELECT COUNT(*) FROM report) AS rows_match"""
)

REACTION_VS_RESPONSE_SQL = (
    PIPELINE_CTES
    + """SELECT reaction, COUNT(*) AS comm_rows, COUNT(CASE WHEN request_cnt > 0 THEN 1 END) AS responding_rows,
       CAST(COUNT(CASE WHEN request_cnt > 0 THEN 1 END) AS DOUBLE) / COUNT(*) AS rate
FROM (
  SELECT 'agree' AS reaction, request_cnt FROM report WHERE request_cnt IS NOT NULL AND agree_resp = 1
  UNION ALL SELECT 'think', request_cnt FROM report WHERE request_cnt IS NOT NULL AND think_resp = 1
  UNION ALL SELECT 'delay', request_cnt FROM report WHERE request_cnt IS NOT NULL AND delay_resp = 1
  UNION ALL SELECT 'sounded', request_cnt FROM report WHERE request_cnt IS NOT NULL AND sounded_resp = 1
  UNION ALL SELECT 'decline', request_cnt FROM report WHERE request_cnt IS NOT NULL AND decline_resp = 1
  UNION ALL SELECT 'none', request_cnt FROM report WHERE request_cnt IS NOT NULL
    AND COALESCE(agree_resp, 0) <> 1 AND COALESCE(think_resp, 0) <> 1 AND COALESCE(delay_resp, 0) <> 1
    AND COALESCE(sounded_resp, 0) <> 1 AND COALESCE(decline_resp, 0) <> 1) t
GROUP BY 1"""
)

PRODUCT_LINE_FUNNEL_SQL = (
    PIPELINE_CTES
    + """SELECT l.crm_prod_nm,
       (SELECT COUNT(DISTINCT customer_id) FROM lc WHERE lc.crm_prod_nm = l.crm_prod_nm) AS contacted_customers,
       (SELECT COUNT(DISTINCT request_id) FROM requests r WHERE r.crm_prod_nm = l.crm_prod_nm) AS requests,
       (SELECT COUNT(DISTINCT request_id) FROM responses s WHERE s.crm_prod_nm = l.crm_prod_nm) AS credited,
       (SELECT COUNT(DISTINCT issue_id) FROM responses s WHERE s.crm_prod_nm = l.crm_prod_nm
          AND s.request_id IS NOT NULL) AS issued,
       (SELECT CAST(SUM(issue_sum) AS DECIMAL(35,2)) FROM responses s WHERE s.crm_prod_nm = l.crm_prod_nm
          AND s.issue_id IS NOT NULL) AS issued_sum
FROM (SELECT unnest(['dolphin', 'casatka', 'pills', 'gepard', 'monkey', 'gepard_saved']) AS crm_prod_nm) l"""
)

BATCH_PRESSURE_BY_LINE_SQL = (
    PIPELINE_CTES
    + """SELECT crm_prod_nm, COUNT(*) AS response_rows, CAST(SUM(cnt_batch_contacts_after) AS BIGINT) AS total_batches,
       CAST(SUM(cnt_batch_contacts_after) AS DOUBLE) / COUNT(*) AS mean_batches,
       MAX(cnt_batch_contacts_after) AS max_batches,
       COUNT(CASE WHEN cnt_batch_contacts_after > 0 THEN 1 END) AS with_batches
FROM responses WHERE request_id IS NOT NULL GROUP BY 1"""
)

CUSTOMER_FIRST_RESPONSE_SQL = (
    PIPELINE_CTES
    + """SELECT customer_id, MIN(request_dt) AS first_request_dt,
       MIN(crm_prod_nm) FILTER (WHERE request_dt = first_dt) AS first_line,
       COUNT(DISTINCT (crm_prod_nm, request_id)) AS credited, COUNT(DISTINCT crm_prod_nm) AS lines
FROM (SELECT *, MIN(request_dt) OVER (PARTITION BY customer_id) AS first_dt
      FROM responses WHERE request_id IS NOT NULL AND customer_id IS NOT NULL) t
GROUP BY 1"""
)

CROSS_LINE_RESPONDERS_SQL = (
    PIPELINE_CTES
    + """SELECT customer_id, COUNT(DISTINCT crm_prod_nm) AS n_lines, list_sort(list_distinct(list(crm_prod_nm))) AS lines,
       COUNT(DISTINCT (crm_prod_nm, request_id)) AS credited
FROM responses WHERE request_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT crm_prod_nm) >= 2"""
)

CUSTOMER_RESPONSE_PROFILE_SQL = (
    PIPELINE_CTES
    + """SELECT c.customer_id, c.contacts, c.offers, c.agreed,
       COALESCE(cr.credited, 0) AS credited, COALESCE(iss.issued, 0) AS issued, am.issue_sum
FROM (SELECT customer_id, COUNT(DISTINCT contact_id) AS contacts, COUNT(DISTINCT offer_id) AS offers,
             COUNT(DISTINCT CASE WHEN agree_resp = 1 THEN offer_id END) AS agreed
      FROM comms WHERE customer_id IS NOT NULL GROUP BY 1) c
LEFT JOIN (SELECT customer_id, COUNT(DISTINCT (crm_prod_nm, request_id)) AS credited FROM responses
           WHERE request_id IS NOT NULL GROUP BY 1) cr ON cr.customer_id = c.customer_id
LEFT JOIN (SELECT customer_id, COUNT(DISTINCT issue_id) AS issued FROM responses GROUP BY 1) iss
       ON iss.customer_id = c.customer_id
LEFT JOIN (SELECT customer_id, CAST(SUM(amount) AS DECIMAL(35,2)) AS issue_sum FROM (
             SELECT customer_id, crm_prod_nm, request_id, issue_id, MAX(issue_sum) AS amount FROM responses
             WHERE issue_id IS NOT NULL GROUP BY 1, 2, 3, 4) d GROUP BY 1) am ON am.customer_id = c.customer_id"""
)

APP_OFFER_DAILY_VOLUME_SQL = """
SELECT CAST(creation_dt AS DATE) AS show_date, COUNT(*) AS shown_rows,
       COUNT(DISTINCT (gold_customer_id, creation_dt, offer_id, product_cd, campaign_cd)) AS distinct_rows,
       COUNT(DISTINCT offer_id) AS offers, COUNT(CASE WHEN product_cd = 'Rejected' THEN 1 END) AS rejected,
       COUNT(CASE WHEN product_cd = 'Convert' THEN 1 END) AS converted, COUNT(DISTINCT gold_customer_id) AS customers
FROM app_offer_history GROUP BY 1"""

DUPLICATE_APP_OFFER_VIEWS_SQL = """
SELECT gold_customer_id, offer_id, COUNT(*) AS shown_rows, COUNT(DISTINCT creation_dt) AS distinct_times,
       COUNT(*) - COUNT(DISTINCT (gold_customer_id, creation_dt, offer_id, product_cd, campaign_cd)) AS exact_copies,
       MIN(creation_dt) AS first_dt, MAX(creation_dt) AS last_dt
FROM app_offer_history GROUP BY 1, 2 HAVING COUNT(*) >= 2"""

VALIDATE_CONTACT_HISTORY_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN contact_id IS NULL THEN 'null_contact_id' WHEN customer_id IS NULL THEN 'null_customer_id'
                 WHEN contact_dttm IS NULL THEN 'null_contact_dttm'
                 WHEN channel_cd IS NULL OR channel_cd NOT IN ('telegramm', 'telepathy', 'email', 'sms', 'push')
                   THEN 'unknown_channel' END AS reason
  FROM contact_history) t WHERE reason IS NOT NULL"""

VALIDATE_REQUESTS_SQL = """
WITH raw AS (
  SELECT request_source AS crm_prod_nm, product_nm, customer_id AS client_id_in_response_table, request_id,
         request_dt, issue_id, issue_dt, TRY_CAST(start_dt AS TIMESTAMP) AS start_dt, issue_sum, start_dt AS start_text
  FROM product_request
  UNION ALL
  SELECT CASE WHEN upper(depo_product) = 'НАКОПИТЕЛЬНЫЙ' THEN 'gepard_saved'
              WHEN depo_product IS NOT NULL THEN 'gepard' END,
         depo_product, customer_id, depo_request_id, request_dt, issue_id, issue_dt,
         TRY_CAST(start_dt AS TIMESTAMP), issue_sum, start_dt
  FROM deposit_request)
SELECT crm_prod_nm, product_nm, client_id_in_response_table, request_id, request_dt, issue_id, issue_dt,
       start_dt, issue_sum, reason FROM (
  SELECT *, CASE WHEN crm_prod_nm IS NULL THEN 'unknown_line' WHEN request_id IS NULL THEN 'null_request_id'
                 WHEN client_id_in_response_table IS NULL THEN 'null_customer'
                 WHEN request_dt IS NULL THEN 'null_request_dt'
                 WHEN issue_dt < request_dt THEN 'issue_before_request'
                 WHEN issue_id IS NULL AND (issue_dt IS NOT NULL OR issue_sum IS NOT NULL) THEN 'issue_without_id'
                 WHEN start_text IS NOT NULL AND (start_dt IS NULL OR NOT regexp_matches(start_text, '^ *[0-9]{4,}-[0-9]{1,2}-[0-9]{1,2}')) THEN 'bad_start_dt' END AS reason
  FROM raw) t WHERE reason IS NOT NULL"""

ORPHAN_CONTACT_OFFERS_SQL = """
SELECT * FROM contact_offer co
WHERE NOT EXISTS (SELECT 1 FROM contact_history ch WHERE ch.contact_id = co.contact_id)"""

UNKNOWN_CUSTOMER_CONTACTS_SQL = """
SELECT contact_id, customer_id, channel_cd, contact_dttm FROM contact_history ch
WHERE channel_cd IN ('telegramm', 'telepathy')
  AND NOT EXISTS (SELECT 1 FROM client_register r WHERE r.gold_customer_id = ch.customer_id)"""

UNKNOWN_BRANCH_CUSTOMERS_SQL = """
SELECT gold_customer_id, branch_entity_id,
       CASE WHEN branch_entity_id IS NULL THEN 'null_branch' ELSE 'unknown_branch' END AS reason
FROM client_register r WHERE NOT EXISTS (SELECT 1 FROM branch_dict b WHERE b.branch_id = r.branch_entity_id)"""

OFFERS_MISSING_PRODUCT_SQL = """
SELECT u.offer_id, CASE WHEN NOT EXISTS (SELECT 1 FROM offer_dict o WHERE o.offer_id = u.offer_id) THEN 'no_offer'
                        ELSE 'no_product' END AS reason
FROM (SELECT DISTINCT offer_id FROM contact_offer WHERE offer_id IS NOT NULL) u
WHERE NOT EXISTS (SELECT 1 FROM offer_dict o JOIN product_dict p ON o.product_cd = p.product_cd
                  WHERE o.offer_id = u.offer_id)"""

REACTION_CONFLICTS_SQL = """
SELECT offer_id, gold_customer_id, COUNT(*) AS n_rows,
       COUNT(DISTINCT (agree_resp, think_resp, delay_resp, sounded_resp, decline_resp)) AS n_variants
FROM customer_reaction GROUP BY 1, 2 HAVING COUNT(*) >= 2"""

CAMPAIGN_CODE_NAME_GROUPS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT a.campaign_cd AS src, b.campaign_cd AS dst
  FROM campaign_dict a JOIN campaign_dict b ON a.campaign_nm = b.campaign_nm
  WHERE a.campaign_cd IS NOT NULL AND b.campaign_cd IS NOT NULL),
reach(src, dst) AS (
  SELECT DISTINCT campaign_cd, campaign_cd FROM campaign_dict WHERE campaign_cd IS NOT NULL
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
groups AS (SELECT src AS campaign_cd, MIN(dst) AS group_cd FROM reach GROUP BY 1)
SELECT campaign_cd, group_cd, COUNT(*) OVER (PARTITION BY group_cd) AS group_size FROM groups"""

DISTINCT_CONTACT_ROWS_SQL = "SELECT DISTINCT * FROM contact_history"

BATCH_CONTACT_COUNTS_SQL = """
SELECT crm_prod_nm, customer_id, COUNT(*) AS contacts, MAX(contact_dt) AS last_contact_dt
FROM batch_contact GROUP BY 1, 2"""

HEAVY_CUSTOMERS_SQL = """
SELECT customer_id, CAST(COUNT(*) AS DOUBLE) AS approx_rows,
       CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM contact_history) AS approx_share
FROM contact_history WHERE customer_id IS NOT NULL GROUP BY 1
HAVING CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM contact_history) >= 0.0075"""

CAMPAIGN_REACH_SQL = f"""WITH {COMMUNICATIONS_CTES}
SELECT campaign_cd, CAST(COUNT(DISTINCT customer_id) AS DOUBLE) AS approx_customers
FROM cwo WHERE campaign_cd IS NOT NULL GROUP BY 1"""

APP_OFFER_CREDIT_SQL = (
    PIPELINE_CTES.rstrip()
    + f""",
named AS (
  SELECT a.* EXCLUDE (campaign_nm, crm_prod_nm), c.campaign_nm
  FROM app_rows a LEFT JOIN (SELECT DISTINCT campaign_cd, campaign_nm FROM campaign_dict) c ON a.campaign_cd = c.campaign_cd),
offered AS (
  SELECT *, {CLASSIFY_CASE.format(name='campaign_nm', code='product_cd')} AS crm_prod_nm
  FROM named WHERE campaign_nm IS NOT NULL),
rivals AS (
  SELECT crm_prod_nm, request_id, contact_dttm, contact_id, offer_id, customer_id, channel_cd FROM pairs
  UNION ALL
  SELECT o.crm_prod_nm, r.request_id, o.contact_dttm, o.contact_id, o.offer_id, o.customer_id, o.channel_cd
  FROM offered o JOIN requests r
    ON o.crm_prod_nm = r.crm_prod_nm AND o.customer_id = r.client_id_in_response_table
   AND r.request_dt >= CAST(CAST(o.contact_dttm AS DATE) AS TIMESTAMP)
   AND r.request_dt < CAST(CAST(o.contact_dttm AS DATE) AS TIMESTAMP) + INTERVAL 7 DAY
  WHERE o.crm_prod_nm IN {LINES_IN}),
now_credited AS (
  SELECT * FROM rivals
  QUALIFY ROW_NUMBER() OVER (PARTITION BY crm_prod_nm, request_id ORDER BY contact_dttm DESC NULLS LAST,
          contact_id DESC NULLS LAST, offer_id DESC NULLS LAST, customer_id DESC NULLS LAST, channel_cd DESC NULLS LAST) = 1)
SELECT n.crm_prod_nm, w.channel_cd AS former_channel, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE n.channel_cd = 'mob_app') AS to_app
FROM now_credited n
LEFT JOIN winners w ON n.crm_prod_nm = w.crm_prod_nm AND n.request_id IS NOT DISTINCT FROM w.request_id
GROUP BY ALL"""
)

# Goes through each customer's contacts in order; last1 and last2 are the times of the latest kept ones.
CONTACT_LIMIT_IMPACT_SQL = (
    PIPELINE_CTES.rstrip().replace("WITH", "WITH RECURSIVE", 1)
    + f""",
ordered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY contact_dttm, contact_id NULLS LAST) AS n
  FROM (SELECT DISTINCT customer_id, contact_id, contact_dttm FROM cwb WHERE contact_dttm IS NOT NULL) d),
replay AS (
  SELECT customer_id, contact_id, contact_dttm, n, TRUE AS kept, contact_dttm AS last1, CAST(NULL AS TIMESTAMP) AS last2
  FROM ordered WHERE n = 1
  UNION ALL
  SELECT o.customer_id, o.contact_id, o.contact_dttm, o.n, o.fits, CASE WHEN o.fits THEN o.contact_dttm ELSE o.last1 END,
         CASE WHEN o.fits THEN o.last1 ELSE o.last2 END
  FROM (SELECT o.*, r.last1, r.last2, r.last2 IS NULL OR r.last2 + INTERVAL 168 HOUR <= o.contact_dttm AS fits
        FROM replay r JOIN ordered o ON o.customer_id = r.customer_id AND o.n = r.n + 1) o),
volume AS (
  SELECT l.crm_prod_nm, COUNT(*) AS contacts, COUNT(*) FILTER (WHERE r.kept) AS kept_contacts
  FROM (SELECT DISTINCT crm_prod_nm, customer_id, contact_id, contact_dttm FROM lc) l
  JOIN replay r ON l.customer_id = r.customer_id AND l.contact_id IS NOT DISTINCT FROM r.contact_id AND l.contact_dttm = r.contact_dttm
  GROUP BY 1),
still AS (
  SELECT p.* FROM pairs p
  JOIN replay r ON p.customer_id = r.customer_id AND p.contact_id IS NOT DISTINCT FROM r.contact_id AND p.contact_dttm = r.contact_dttm
  WHERE r.kept
  QUALIFY ROW_NUMBER() OVER (PARTITION BY p.crm_prod_nm, p.request_id ORDER BY p.contact_dttm DESC, p.contact_id DESC NULLS LAST,
          p.offer_id DESC NULLS LAST, p.customer_id DESC, p.channel_cd DESC) = 1),
credit AS (
  SELECT w.crm_prod_nm, COUNT(*) AS credited, COUNT(s.crm_prod_nm) AS credited_kept,
         COUNT(*) FILTER (WHERE s.crm_prod_nm IS NOT NULL AND (w.customer_id, w.contact_id, w.contact_dttm)
                          IS DISTINCT FROM (s.customer_id, s.contact_id, s.contact_dttm)) AS moved
  FROM winners w LEFT JOIN still s ON w.crm_prod_nm = s.crm_prod_nm AND w.request_id IS NOT DISTINCT FROM s.request_id
  GROUP BY 1)
SELECT line AS crm_prod_nm, COALESCE(contacts, 0) AS contacts, COALESCE(kept_contacts, 0) AS kept_contacts,
       COALESCE(credited, 0) AS credited, COALESCE(credited_kept, 0) AS credited_kept, COALESCE(moved, 0) AS moved
FROM (SELECT UNNEST([{LINES_IN.strip("()")}]) AS line) l
LEFT JOIN volume v ON v.crm_prod_nm = line LEFT JOIN credit c ON c.crm_prod_nm = line"""
)
