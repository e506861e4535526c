"""Tests for the library. All hand-written rows, names, addresses and replies are synthetic."""
