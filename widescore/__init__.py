"""Binary risk scoring on wide cohorts with Apache Spark."""

import sys

from pyspark import cloudpickle

from widescore.cohort import Cohort, Roles
from widescore.errors import CannotFitError, InputError, MissingColumnError
from widescore.models.recipes import Boosting, Forest, Inputs, Logistic, LogLoss, Recipe
from widescore.models.risk_model import RiskModel
from widescore.models.training import fit
from widescore.models.tuning import cross_validate
from widescore.operators.features import feature_table
from widescore.operators.pca import Pca, PcaByVariance
from widescore.operators.pls import Pls
from widescore.operators.screening import screen, screened
from widescore.session import build_session
from widescore.sources.tables import read_cohort

# Pickle helpers by value with the tasks that call them, so the package need not be installed on executors.
# Aliases defined with the ``type`` statement cannot be pickled by value, so the package uses plain assignments.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Boosting",
    "CannotFitError",
    "Cohort",
    "Forest",
    "InputError",
    "Inputs",
    "LogLoss",
    "Logistic",
    "MissingColumnError",
    "Pca",
    "PcaByVariance",
    "Pls",
    "Recipe",
    "RiskModel",
    "Roles",
    "build_session",
    "cross_validate",
    "feature_table",
    "fit",
    "read_cohort",
    "screen",
    "screened",
]
