"""Keeping the published tables current while estimate lines stream in."""

__all__ = []
