"""Dates and column roles shared by the jobs."""

from datetime import date

# The current snapshot date, and the latest snapshot date whose 90-day outcomes were known by then.
OBSERVATION_DATE = date(2024, 6, 30)
TRAINING_DATE = date(2024, 3, 31)

# Non-feature columns of the application tables, and the features that are external agency scores.
NON_FEATURE_COLUMNS = ("id", "branch", "label")
AGENCY_SCORES = ("ext_score_a", "ext_score_b", "ext_score_c")

# Number of top-ranked rows selected for follow-up.
TOP_K = 300
# Number of cross-validation folds for boosted trees.
NUM_FOLDS = 4

# Expected vector dimensions in ``measurements`` and ``embeddings``.
MEASUREMENT_SIZE = 30
EMBEDDING_SIZE = 64
