"""Cohort economics for a two-sided marketplace, on Spark.

Users are grouped by signup date, and each cohort's predicted lifetime value (LTV) is compared
with its customer acquisition cost (CAC), measured as ad spend.
"""

from cohortline.model.relations import Model
from cohortline.sources.inputs import Inputs, read_csv_inputs, read_inputs
from cohortline.storage.warehouse import Warehouse

__all__ = ["Inputs", "Model", "Warehouse", "read_csv_inputs", "read_inputs"]
