"""touchline: campaign response attribution on Spark.

Enrich outbound CRM contacts into communications, credit every product
request to the last contact whose channel window holds it, count the bulk
contacts in between and report requests, issues and amounts per contact
and offer. Every step is a DataFrame function; see ``touchline.plans.jobs``
for runnable jobs over a folder of input tables.
"""

from touchline.config import DEFAULT_CONFIG, AttributionConfig
from touchline.sources.tables import CrmTables

__all__ = ["AttributionConfig", "CrmTables", "DEFAULT_CONFIG"]
