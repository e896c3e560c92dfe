"""Operators that turn raw documents and web pages into training data. No other package depends on this one."""
