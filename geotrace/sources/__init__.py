"""Readers that turn raw dumps into typed DataFrames, and writers for results."""
