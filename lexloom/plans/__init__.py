"""Batch jobs that write a catalogue: collect, update, compact, publish and migrate."""
