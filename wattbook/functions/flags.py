"""Data quality rules: anomalous but possible values are flagged and kept unchanged."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattbook import policy
from wattbook.schemas import DEMAND, Dataset


@dataclass(frozen=True)
class FlagRules:
    """Builds the comma-separated quality flags for a value, or an empty string if none apply."""

    extreme_mwh: int = policy.EXTREME_MWH
    storage_fuels: Sequence[str] = policy.STORAGE_FUELS

    def demand(self, mwh: Column) -> Column:
        return F.concat_ws(
            ",", F.when(mwh <= 0, "nonpositive_demand"), self._extreme(mwh)
        )

    def generation(self, mwh: Column, fueltype: Column) -> Column:
        """Return the quality flags for a generation value.

        Storage charging is routine, so it gets a separate flag to avoid masking unexpected negative values.
        """
        negative_flag = F.when(
            fueltype.isin(*self.storage_fuels), "storage_charging"
        ).otherwise("negative_generation")
        return F.concat_ws(",", F.when(mwh < 0, negative_flag), self._extreme(mwh))

    def of_table(self, dataset: Dataset) -> Column:
        """Return the quality flags for rows with the schema of the dataset's stored table."""
        mwh = F.col(dataset.measure)
        return (
            self.demand(mwh)
            if dataset is DEMAND
            else self.generation(mwh, F.col("fueltype"))
        )

    def _extreme(self, mwh: Column) -> Column:
        return F.when(
            ~mwh.between(-self.extreme_mwh, self.extreme_mwh), "extreme_value"
        )


CURRENT_FLAG_RULES = FlagRules()
