"""Fault injection helpers for simulating crashes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tripflow.sources import monthly
from tripflow.sources.tables import write


@contextmanager
def crashing_mid_swap() -> Iterator[None]:
    """Inject and expect a crash during partition overwrite that empties every rewritten week except the last."""

    def failing_write(df, path, *write_args, keep_other_partitions=False):
        write(df, path, *write_args, keep_other_partitions=keep_other_partitions)
        if keep_other_partitions:
            for month, week in sorted(monthly.get_distinct_weeks(df))[:-1]:
                write(
                    df.drop(*write_args[1:]).limit(0),
                    f"{path}/year_month={month}/week_of_month={week}",
                    "overwrite",
                )
            raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(monthly, "write", failing_write)
        yield
