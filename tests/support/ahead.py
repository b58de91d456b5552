"""Run independent test cases concurrently, since a small Spark job leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def computed_ahead(request, compute):
    """Submit ``compute(**params)`` for every selected test that uses the requesting fixture.

    Yields a dict of futures keyed by test name.
    """
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {
            item.name: pool.submit(compute, **item.callspec.params)
            for item in request.session.items
            if item.module is request.module
            and request.fixturename in item.fixturenames
        }
    finally:
        pool.shutdown(cancel_futures=True)
