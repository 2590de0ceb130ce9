"""Grouping and summing within one row's arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    An expression mentioned inside a lambda is otherwise evaluated again for every element. As
    the start value of a fold over nothing, it is evaluated once and handed on without a copy.
    """
    return F.aggregate(
        F.array(), value, lambda bound, _: bound, lambda bound: body(bound)
    )


def length(items: Column | str) -> Column:
    """The number of elements as a long, 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0)).cast("long")


def count_where(items: Column | str, condition: Callable[[Column], Column]) -> Column:
    """The number of elements that meet `condition`, 0 for a null array."""
    return length(F.filter(items, lambda item: condition(item)))


def any_where(items: Column | str, condition: Callable[[Column], Column]) -> Column:
    """Whether some element meets `condition`; unlike `exists`, never null."""
    return F.coalesce(F.exists(items, lambda item: condition(item)), F.lit(False))


def total(amounts: Column | str) -> Column:
    """The sum of the non-null elements as a double, null if there are none, like SQL's `sum`."""
    nothing = F.lit(None).cast("double")
    return F.aggregate(
        amounts, nothing, lambda so_far, x: F.coalesce(so_far + x, so_far, x)
    )


def elements_at(items: Column, indexes: Column) -> Column:
    """The elements at `indexes`, which count from 0."""
    return F.transform(indexes, lambda index: items[index])


def map_with_next(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """`combine(element, next element)` for each element; the last one is followed by null."""
    return let(
        items,
        lambda array: F.transform(
            array, lambda item, i: combine(item, F.get(array, i + 1))
        ),
    )


def map_runs(
    items: Column,
    starts_run: Callable[[Column, Column], Column],
    summarize: Callable[[Column], Column],
) -> Column:
    """Cut an array into runs of neighbours and return `summarize(run)` for each, in linear time.

    A run starts at the first element and wherever `starts_run(element, previous)` holds.
    """

    def cut(array: Column) -> Column:
        size = F.array_size(array)

        def is_bound(index: Column) -> Column:
            return (
                (index == 0)
                | (index == size)
                | starts_run(array[index], array[index - 1])
            )

        def summaries(bounds: Column) -> Column:
            def summary(place: Column) -> Column:
                # Not `slice`, which walks the whole array each time it is called in a lambda.
                return let(
                    elements_at(
                        array, F.sequence(bounds[place - 1], bounds[place] - 1)
                    ),
                    summarize,
                )

            return F.transform(F.sequence(F.lit(1), F.size(bounds) - 1), summary)

        bounds = F.filter(F.sequence(F.lit(0), size), is_bound)
        return F.when(size > 0, let(bounds, summaries)).when(size == 0, F.array())

    return let(items, cut)


def map_groups(
    items: Column, key: str, summarize: Callable[[Column], Column]
) -> Column:
    """Group an array of structs by its first field, `key`, and summarize each group."""
    return map_runs(
        F.sort_array(items),
        lambda item, previous: ~item[key].eqNullSafe(previous[key]),
        summarize,
    )
