"""Incremental table updates from loads and changelogs, and history queries over the changelogs."""
