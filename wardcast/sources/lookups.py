"""Narrow, bucketed lookup tables derived from input tables, for key lookups by small batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardcast.sources.tables import StoredTable
from wardcast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LookupTable:
    """A lookup table built by applying ``derive`` to an input ``table``, bucketed by ``key``.

    New files are transformed on their own and appended, so a key's rows must be additive across
    batches. Any other change to the input table triggers a full rebuild.
    """

    table: str
    key: str
    derive: Callable[[DataFrame], DataFrame]

    def up_to_date(
        self, source: Warehouse, output: Warehouse, owner: str
    ) -> StoredTable:
        """Refresh ``owner``'s lookup table in ``output`` from ``source`` and return it."""
        lookup = output.table(f"lookups/{owner}/{self.table}", bucket_by=[self.key])
        [state] = source.states(self.table).values()
        if state.fingerprint != (last_fingerprint := lookup.note("source")):
            metadata = {"source": state.fingerprint, "batch_id": state.newest_file}
            new_df = source.delivered_since(
                self.table, last_fingerprint, lookup.note("batch_id"), state
            )
            if new_df is None:
                lookup.replace(
                    self.derive(source.read(self.table, as_of=state)), **metadata
                )
            else:
                lookup.append(self.derive(new_df), **metadata)
        lookup.compact_if_due()
        return lookup
