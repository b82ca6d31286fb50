"""Memory management for Python workers, which are reused across stages alongside the JVM heap."""

import ctypes
import platform
from collections.abc import Callable, Hashable
from functools import lru_cache

import pyarrow as pa


@lru_cache(maxsize=1)
def resident[T](build: Callable[..., T], *arguments: Hashable) -> T:
    """Return ``build(*arguments)``, cached across tasks until another large table evicts it."""
    return build(*arguments)


def release_free_memory() -> None:
    """Release unused allocator memory, which counts against the executor's memory limit."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
