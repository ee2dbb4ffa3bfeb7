"""Array expressions that Spark does not provide, and let-bindings for their lambdas."""


def let(body: str, /, **bindings: str) -> str:
    """Wrap ``body`` in let-bindings, each evaluated once per row and visible to subsequent bindings.

    Catalyst would otherwise inline an expression into the lambdas that use it and re-evaluate it for every element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def prefix_sums(array_expr: str) -> str:
    """Compute an array's prefix sums by stride doubling, since growing an array in ``aggregate`` is quadratic."""
    passes = "sequence(0, int(log2(greatest(size(_terms), 1))))"
    scan_step = "transform(_sums, (_sum, _at) -> _sum + coalesce(get(_sums, _at - shiftleft(1, _pass)), 0))"
    return let(
        f"aggregate({passes}, _terms, (_sums, _pass) -> {scan_step})",
        _terms=f"{array_expr}::ARRAY<BIGINT>",
    )
