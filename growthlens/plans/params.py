"""Business parameters of the standing reports.

These are the identifiers and dates of the experiments and dashboards the
reports were written for.  Each plan passes them to the operators, which
take them as plain arguments, so other experiments reuse the same code.
"""

# Email experiment: product offered to qualified sellers, launch day, first
# balanced day, and the campaign ids of each arm with their labels.
EMAIL_PRODUCT = "SELL_DIRECT"
EMAIL_LAUNCH = "2025-02-03 00:00:00"
EMAIL_START = "2025-02-04 00:00:00"
EMAIL_CONTROL_CAMPAIGNS = (4410021, 4410022, 4410023, 4410024, 4410025, 4410026)
EMAIL_TEST_CAMPAIGNS = (4470301, 4470302, 4470303, 4470304, 4470305, 4470306)
EMAIL_CONTROL_LABEL = "control campaigns"
EMAIL_TEST_LABEL = "test campaigns"

# Listing-page conversion experiment.
CONV_EXPERIMENT = "48213377501"
CONV_CONTROL_VARIATION = "48190022310"
CONV_TREATMENT_VARIATION = "48190022311"
CONV_START = "2025-03-10 00:00:00"
CONV_CHANNEL = "seller"
CONV_WINDOW = (0, 14)
# Last day with complete data; later registrations are not read out.
CONV_END = "2025-06-30"
# Set to (experiment id, start date) to read out one experiment instead of all.
ALL_EXPERIMENTS_ONLY = ()

# Period rollups of address inputs.
ROLLUP_SINCE = "2024-01-01"
PIVOT_AS_OF = "2025-06-30"
YOY_FIRST, YOY_LAST = "2025-01-01", "2025-06-23"
FORECAST_CUTOFF = "2025-06-03 00:00:00"
VIEWERS_FIRST, VIEWERS_LAST = "2024-07-28", "2025-06-30"

# Entry-page attribution: address-box tags of the two measured entry pages,
# and the tags of every entry page (for the homepage share).
ENTRY_SINCE = "2024-07-01"
ENTRY_AS_OF = "2025-07-01"
ENTRY_TAG_PAGES = {"buysell_hero_cta": "buy_and_sell", "home_hero_form": "homepage"}
ENTRY_ALL_TAGS = ("home_hero_form", "buysell_hero_cta", "sell_landing_cta", "agent_page_form")

# Buyer-offer history report on recent cancellations.
CANCEL_REASON = "other"
CANCEL_AS_OF = "2025-06-30"
CANCEL_DAYS = 7

# Offer whose history is looked up; empty for the first one.
OFFER_ID = ""

# Training cut-offs of the models: rows before train, rows from it are scored.
HELD_MODEL_CUTOFF = "2025-01-01 00:00:00"
CLICK_MODEL_CUTOFF = "2025-04-01 00:00:00"
