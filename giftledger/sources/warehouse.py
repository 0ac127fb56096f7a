"""Directory layout of the warehouse."""

from dataclasses import dataclass

from giftledger.sources.catalog import QUALITY_LOG


@dataclass(frozen=True)
class Warehouse:
    """Paths to the warehouse layers under a common root."""

    root: str

    @property
    def bronze(self) -> str:
        """Path to the raw filings."""
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        """Path to the star schema tables."""
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        """Path to the aggregate and compliance tables."""
        return f"{self.root}/gold"

    @property
    def log(self) -> str:
        """Path to the data quality log."""
        return QUALITY_LOG.path(f"{self.root}/ops")

    @property
    def rebuilds(self) -> str:
        """Path to the numbered rebuild directories, each with a marker file per completed stage."""
        return f"{self.root}/ops/rebuilds"
