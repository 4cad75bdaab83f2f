"""Defaults of the scoring job. Every value is also a parameter of the functions that use it."""

# Lifetime number of requests admitted per client.
DEFAULT_CAP = 5000

# Box-Cox exponents fitted for the stored network (income, wealth).
INCOME_LAMBDA = 0.3026418664067109
WEALTH_LAMBDA = 0.1336735055366279

# Cumulative rows after which the throughput of a run is reported.
REPORT_AFTER_ROWS = 5000

# Topic the notifications are published on.
DEFAULT_TOPIC = "notifications"

# The nine model inputs, in the order the network expects them.
FEATURES = (
    "age",
    "gender",
    "family_members",
    "financial_education",
    "income_bc",
    "wealth_bc",
    "income_investment",
    "accumulation_investment",
    "financial_status",
)

# Names under which the fitted scaler stores the nine inputs.
SCALER_FEATURE_NAMES = (
    "age",
    "gender",
    "family_members",
    "financial_education",
    "income",
    "wealth",
    "income_investment",
    "accumulation_investment",
    "financial_status",
)

# Activations the network evaluator supports.
ACTIVATIONS = ("relu", "sigmoid", "tanh", "linear")

# Weights of a network up to which it is loaded.
MAX_MODEL_WEIGHTS = 5_000_000

# Rows of the keyed catalogue up to which it is broadcast; a larger one is joined by salted keys.
MAX_BROADCAST_ROWS = 500_000
