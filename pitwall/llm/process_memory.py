"""What operators remember in a Python process, which Spark reuses from one stage to the next.

Words, shingles and transitions are remembered to save time. An operator that starts in a process
makes the ones before it forget theirs, so a chain of operators needs no more memory than its
largest member.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa

_forget_last: dict[str, Callable[[], object]] = {}


def remember_only(operator: str, forget: Callable[[], object] = lambda: None) -> None:
    """Forget what other operators remembered and give their memory back to the system.

    ``forget`` does the same for this operator later.
    """
    if operator not in _forget_last:
        for forget_last in _forget_last.values():
            forget_last()
        _forget_last.clear()
        pa.default_memory_pool().release_unused()
        _forget_last[operator] = forget
