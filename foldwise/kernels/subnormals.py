"""Flush-to-zero mode for subnormal numbers, those below about 1e-38 in single precision.

Many x86 CPUs take over a hundred cycles for an operation with a subnormal operand or result. These are common in
training: an inactive unit's average gradient decays into that range within a thousand steps and stays there, and the
square of a penalised weight gets there even sooner. Without flushing, the more rows in an epoch, the slower its steps.
"""

import ctypes
import platform
import sys
from collections.abc import Iterator
from contextlib import contextmanager

# On x86-64 Linux, C's fenv_t is eight 32-bit words. The last is MXCSR, the SIMD control register.
_FloatEnvironment = ctypes.c_uint32 * 8
_FLUSH_RESULTS, _FLUSH_OPERANDS = 1 << 15, 1 << 6


def _load_libm() -> ctypes.CDLL | None:
    if sys.platform != "linux" or platform.machine() != "x86_64":
        return None
    library = ctypes.CDLL(None)
    return (
        library
        if hasattr(library, "fegetenv") and hasattr(library, "fesetenv")
        else None
    )


_LIBM = _load_libm()
SUPPORTS_FLUSH_TO_ZERO = _LIBM is not None


@contextmanager
def subnormals_flushed() -> Iterator[None]:
    """Flush subnormals to zero on the current thread until the block exits. A no-op on unsupported platforms."""
    original_env = _FloatEnvironment()
    if not SUPPORTS_FLUSH_TO_ZERO or _LIBM.fegetenv(original_env):
        yield
        return
    flush_env = _FloatEnvironment(*original_env)
    flush_env[-1] |= _FLUSH_RESULTS | _FLUSH_OPERANDS
    _LIBM.fesetenv(flush_env)
    try:
        yield
    finally:
        _LIBM.fesetenv(original_env)
