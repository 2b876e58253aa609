"""Failure injection for simulating a crash at a specific step of a job."""

from __future__ import annotations

from collections.abc import Callable
from unittest import mock


class InjectedFailure(Exception):
    pass


def inject_failure(
    target_class: type,
    method_name: str,
    after: bool = False,
    when: Callable = lambda instance: True,
):
    """Return a patch that makes a method raise ``InjectedFailure`` on instances matching ``when``.

    If ``after`` is true, the original method runs before the exception is raised.
    """
    original = getattr(target_class, method_name)

    def failing_method(instance, *args, **kwargs):
        if not when(instance):
            return original(instance, *args, **kwargs)
        if after:
            original(instance, *args, **kwargs)
        raise InjectedFailure(method_name)

    return mock.patch.object(target_class, method_name, failing_method)
