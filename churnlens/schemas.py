"""Column lists and declared schemas of the usage and checkout domains.

The usage export has 21 columns in a fixed file order; the churn model reads 13
of them in a fixed order; the checkout fact table has 66 columns in insert
order. These lists fix the column layout every job relies on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Customer key of the usage table.
CUSTOMER_KEY = ["area_code", "phone_number"]

# The 21 usage columns in export-file order, with their declared types.
USAGE_FIELDS = [
    ("area_code", T.IntegerType()),
    ("phone_number", T.StringType()),
    ("state", T.StringType()),
    ("account_length", T.DoubleType()),
    ("international_plan", T.StringType()),
    ("voice_mail_plan", T.StringType()),
    ("number_vmail_messages", T.DoubleType()),
    ("total_day_minutes", T.DoubleType()),
    ("total_day_calls", T.DoubleType()),
    ("total_day_charge", T.DoubleType()),
    ("total_eve_minutes", T.DoubleType()),
    ("total_eve_calls", T.DoubleType()),
    ("total_eve_charge", T.DoubleType()),
    ("total_night_minutes", T.DoubleType()),
    ("total_night_calls", T.DoubleType()),
    ("total_night_charge", T.DoubleType()),
    ("total_intl_minutes", T.DoubleType()),
    ("total_intl_calls", T.DoubleType()),
    ("total_intl_charge", T.DoubleType()),
    ("number_customer_service_calls", T.DoubleType()),
    ("churned", T.IntegerType()),
]
USAGE_COLUMNS = [name for name, _ in USAGE_FIELDS]
USAGE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in USAGE_FIELDS])

# Charges that make up customer spend; the international charge is not spend.
SPEND_CHARGES = ["total_day_charge", "total_eve_charge", "total_night_charge"]

# Columns an update-only merge sets from the correction source.
MERGE_SET_COLUMNS = ["total_day_minutes", "total_eve_minutes", "total_intl_calls"]

# The churn model's 13 input features, in vector order.
CHURN_FEATURES = [
    "account_length",
    "total_day_minutes",
    "total_day_calls",
    "total_eve_calls",
    "total_eve_minutes",
    "total_night_calls",
    "total_intl_calls",
    "total_intl_minutes",
    "number_customer_service_calls",
    "total_day_charge",
    "total_eve_charge",
    "total_night_charge",
    "total_intl_charge",
]
CHURN_LABEL = "churned"

# Columns of the usage change log on top of the 21 usage columns.
VERSION_COL = "version"
CHANGE_COL = "change"
CHANGES_SCHEMA = T.StructType(
    [T.StructField(VERSION_COL, T.LongType(), True), T.StructField(CHANGE_COL, T.StringType(), True)]
    + list(USAGE_SCHEMA.fields)
)
VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), True),
        T.StructField("operation", T.StringType(), True),
        T.StructField("committed_at", T.TimestampNTZType(), True),
        T.StructField("parameters", T.StringType(), True),
        T.StructField("committed_by", T.StringType(), True),
    ]
)

# The 52 string columns of the parsed checkout events, in landing order.
CHECKOUT_COLUMNS = [
    "event_id", "event_time", "parent_event_id", "session_id", "user_browser_id",
    "client_ip_address", "page_id", "parent_page_id", "page_url", "page_path",
    "page_hostname", "page_channel", "page_country", "page_division", "page_type",
    "page_app", "page_domain", "user_uuid", "user_agent", "user_permalink",
    "user_logged_in", "user_device", "user_device_type", "deal_permalink_ig",
    "deal_permalink", "deal_uuid", "order_id", "order_uuid", "parent_order_uuid",
    "parent_order_id", "referral_url", "search_term", "referrer_domain", "utm_campaign",
    "utm_source", "utm_medium", "mktg_campaign", "utm_campaign_channel",
    "utm_campaign_strategy", "utm_campaign_inventory", "utm_campaign_brand",
    "mktg_adgroup", "mktg_ad_matchtype", "email_position", "browser", "browser_version",
    "user_agent_os", "internal_ip_ind", "page_campaign", "user_platform", "event_date",
    "event_hour",
]
CHECKOUT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CHECKOUT_COLUMNS])

# Partition columns of the checkout fact table, outermost first.
FACT_PARTITIONS = ["event", "dt", "hr"]

# Columns returned when a fact load is read back for inspection.
FACT_REPORT_COLUMNS = [
    "event_id", "event_time", "session_id", "user_uuid", "deal_uuid", "order_id",
    "user_agent", "browser", "deal_permalink", "referrer_url", "referrer_search_term",
    "os", "platform", "client_event_time", "deal_option_id", "widget_name",
    "widget_content_name", "widget_content_type", "widget_content_position",
    "widget_content_typepos", "secondary_widgets", "shopping_cart_uuid", "cart_contents",
    "widget_campaign", "widget_content_campaign", "bot_flag", "mobile_flag", "event",
    "dt", "hr",
]
