from tests.shipping import get_unpickling_error
from widescore.models.linear import LinearModel
from widescore.models.risk_model import RiskModel
from widescore.operators.moments import Moments
from widescore.operators.scaling import Projection
from widescore.plans.value_ranges import SortKey, merge_value_counts


def test_task_helpers_unpickle_without_package_installed():
    assert (
        get_unpickling_error(
            LinearModel, Moments, Projection, RiskModel, SortKey, merge_value_counts
        )
        is None
    )
