"""Default settings for the standard experiment."""

SEED = 42

# Minimum number of distinct listeners per track and distinct tracks per user.
MIN_SUPPORT = 6

# Fraction of users sampled into a cohort, and fraction of their user-track pairs used for training.
USER_SHARE = 0.5
TRAIN_SHARE = 0.8

# Length of a recommendation list, and the cutoff for the ranking metrics.
K = 100

# Damping factor of the popularity model, and the candidate values for tuning it.
BETA = 10
BETAS = (0, 10, 20, 30, 40, 50, 60, 70, 80, 90)

# ALS hyperparameter grid: number of latent factors, regularisation and confidence weight.
ALS_RANKS = (20, 50, 100)
ALS_REGS = (0.1, 1.0, 10.0)
ALS_ALPHAS = (1.0, 5.0, 10.0)
