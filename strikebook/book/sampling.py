"""Synthetic deal generation for capacity planning and dry runs of the margin job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from strikebook.operators.joins import lookup_join
from strikebook.operators.ordering import number_rows
from strikebook.settings import Sampling
from strikebook.sources.schemas import TERMS, TICKET

MAX_VOLUME = 99
_DEALS_PER_TASK = 2_000_000


def generate_random_deals(
    instruments: DataFrame, sampling: Sampling = Sampling()
) -> DataFrame:
    """Generate deals with a uniformly sampled instrument, buyer, distinct seller and volume, plus instrument terms.

    Each random value is a hash of the seed and the deal number, so the output is independent of cluster
    size and instrument order, and retried tasks generate the same deals.
    """
    spark = instruments.sparkSession
    indexed_instruments = number_rows(instruments, ["instrument_id"], "pick")
    instrument_count = indexed_instruments.count()

    def sample_int(salt: str, num_choices: int) -> Column:
        return pmod(
            xxhash64(lit(f"{sampling.seed}/{salt}"), "deal_no"), lit(num_choices)
        )

    num_partitions = max(
        spark.sparkContext.defaultParallelism, sampling.deals // _DEALS_PER_TASK
    )
    buyer_id = sample_int("buyer", sampling.counterparts)
    deals = (
        spark.range(0, sampling.deals if instrument_count else 0, 1, num_partitions)
        .toDF("deal_no")
        .withColumns(
            {
                "pick": sample_int("instrument", max(instrument_count, 1)),
                "buyer_id": buyer_id,
                # A non-zero offset from the buyer selects uniformly among the other counterparties.
                "seller_id": (
                    buyer_id + 1 + sample_int("seller", sampling.counterparts - 1)
                )
                % sampling.counterparts,
                "volume": (sample_int("volume", MAX_VOLUME) + 1).cast("int"),
            }
        )
    )
    return lookup_join(
        deals, indexed_instruments, "pick", bound=indexed_instruments
    ).select("deal_no", *TICKET, *TERMS)
