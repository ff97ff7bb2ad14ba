"""The bronze, silver and gold layers, and the pipeline that loads new files through them."""

from tillhouse.plans.lakehouse.layout import Lakehouse
from tillhouse.plans.lakehouse.run import STAGES, run_lakehouse

__all__ = ["STAGES", "Lakehouse", "run_lakehouse"]
