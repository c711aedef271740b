"""Run many small queries concurrently. Each spends most of its time in query planning, which leaves the cores idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


@contextmanager
def prefetched(
    spark: SparkSession, data_dir: str, queries: Iterable[Query]
) -> Iterator[Callable[[Query], DataFrame]]:
    """Submit the queries to a thread pool and yield a function that returns a query's result or raises its error."""

    def run_query(query: Query) -> DataFrame:
        result_df = query(spark.newSession(), data_dir)
        return spark.createDataFrame(result_df.toArrow(), result_df.schema)

    pool = ThreadPoolExecutor(5)
    futures = {query: pool.submit(run_query, query) for query in queries}
    try:
        yield lambda query: (
            run_query(query) if futures[query].cancel() else futures[query].result()
        )
    finally:
        pool.shutdown(cancel_futures=True)
