"""Business settings of the attribution job.

Every value that decides which contact earns a request lives here, so that a
team can change a channel window or add a product line without touching the
operators. The defaults are the settings of the original CRM report.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Product lines (crm_prod_nm) that requests can be credited to.
PRODUCT_LINES: tuple[str, ...] = ("dolphin", "casatka", "pills", "gepard", "monkey", "gepard_saved")

# Sentinel line of campaigns that never earn a response.
NO_PRODUCT = "No product"

# Response window length in days per contact channel; other channels never match.
CHANNEL_WINDOW_DAYS: dict[str, int] = {"telegramm": 1, "telepathy": 7, "mob_app": 7}

# Contact channels taken from the contact history into communications.
CONTACT_CHANNELS: tuple[str, ...] = ("telegramm", "telepathy")

# Channel given to contact rows made from mobile-app offers.
APP_CHANNEL = "mob_app"

# Product codes of app offers that are statuses, not products.
APP_EXCLUDED_CODES: tuple[str, ...] = ("Rejected", "Convert")

# Synthetic app contact ids start right above this number.
APP_CONTACT_ID_OFFSET = 10_000_000_000

# Upper-cased deposit product name that marks a savings deposit (line gepard_saved).
SAVINGS_DEPOSIT_NAME = "НАКОПИТЕЛЬНЫЙ"

# Optional product-name filters per line: dolphin requests must name a kids
# product ("малыш", baby) and casatka requests an adult one ("взрослый", adult).
REQUEST_NAME_FILTERS: dict[str, str] = {"dolphin": "малыш", "casatka": "взрослый"}

# Channels a valid contact history row may carry.
KNOWN_CHANNELS: tuple[str, ...] = ("telegramm", "telepathy", "email", "sms", "push")


@dataclass(frozen=True)
class ClassifierRule:
    """One rule of the campaign classifier; the first rule that matches wins.

    ``name_any``: the lower-cased campaign name contains one of these strings.
    ``name_none``: the lower-cased name contains none of these.
    ``code_none``: the product code, as written, contains none of these.
    ``code_any``: alternatively the product code contains one of these.
    ``raw_name_any``: the name in its original case contains one of these.
    """

    line: str
    name_any: tuple[str, ...] = ()
    name_none: tuple[str, ...] = ()
    code_none: tuple[str, ...] = ()
    code_any: tuple[str, ...] = ()
    raw_name_any: tuple[str, ...] = ()


# Campaign classifier rules in priority order: marker words of each product line.
CLASSIFIER_RULES: tuple[ClassifierRule, ...] = (
    ClassifierRule("dolphin", name_any=(" dolphin ", " ps ", " dolphin+ps ")),
    ClassifierRule("casatka", name_any=(" casatka ",)),
    ClassifierRule("pills", name_any=("pills", "ln_", "top pills")),
    ClassifierRule("gepard", name_any=("gepard",), name_none=("gepard_save",), code_none=("gepard_saved",)),
    ClassifierRule("gepard_saved", name_any=("gepard_save",), code_any=("gepard_save",)),
    ClassifierRule("monkey", name_any=("monkey",)),
    ClassifierRule(NO_PRODUCT, name_any=("alert",)),
    ClassifierRule(NO_PRODUCT, raw_name_any=("Giraffik", "Rhinocerus", "Lion", "Cobra")),
)


@dataclass(frozen=True)
class AttributionConfig:
    """Settings of one attribution run; defaults reproduce the CRM report."""

    product_lines: tuple[str, ...] = PRODUCT_LINES
    channel_window_days: dict[str, int] = field(default_factory=lambda: dict(CHANNEL_WINDOW_DAYS))
    contact_channels: tuple[str, ...] = CONTACT_CHANNELS
    app_channel: str = APP_CHANNEL
    app_excluded_codes: tuple[str, ...] = APP_EXCLUDED_CODES
    app_contact_id_offset: int = APP_CONTACT_ID_OFFSET
    classifier_rules: tuple[ClassifierRule, ...] = CLASSIFIER_RULES
    request_name_filters: dict[str, str] = field(default_factory=dict)
    include_app_contacts: bool = True

    def with_name_filters(self) -> "AttributionConfig":
        """The same settings with the kids/adult request-name filters switched on."""
        return replace(self, request_name_filters=dict(REQUEST_NAME_FILTERS))

    def with_uniform_window(self, days: int) -> "AttributionConfig":
        """The same settings with every attributable channel given a window of ``days``."""
        return replace(self, channel_window_days={ch: days for ch in self.channel_window_days})

    def with_app_id_offset(self, offset: int) -> "AttributionConfig":
        """The same settings with app contact ids starting right above ``offset``."""
        return replace(self, app_contact_id_offset=offset)


DEFAULT_CONFIG = AttributionConfig()
