"""App contacts that are stored once and grow with each delivery of app offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.config import DEFAULT_CONFIG, AttributionConfig
from touchline.operators.app_contacts import APP_ORDER, as_contacts, shows_with_branch
from touchline.sources.numbered import RANGE_ROWS, NumberedTable


class GrowingAppContacts:
    """The app contacts stored under ``root``.

    After any deliveries, in any order, they equal the contacts that
    :func:`touchline.operators.app_contacts.app_contacts` builds from all offers at once, ids
    included. A delivery reads and writes only the ranges of customers and times that it adds to.
    Each show keeps the branch that its customer had on delivery. After a change of the customer
    register, start under a new ``root``.
    """

    def __init__(
        self, spark: SparkSession, root: str, config: AttributionConfig = DEFAULT_CONFIG, range_rows: int = RANGE_ROWS
    ) -> None:
        self.config, self.shows = config, NumberedTable(spark, root, APP_ORDER, range_rows)

    def deliver(self, app_offers: DataFrame, customers: DataFrame, branches: DataFrame, number: int) -> None:
        """Add the new shows of delivery ``number``. Numbers rise from 0; a repeated delivery changes nothing."""
        self.shows.add(shows_with_branch(app_offers, customers, branches, self.config), number)

    def read(self) -> DataFrame:
        """All contacts so far, with gapless ids."""
        return as_contacts(self.shows.read("_n", self.config.app_contact_id_offset + 1), "_n", self.config)
