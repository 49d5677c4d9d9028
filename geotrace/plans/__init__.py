"""Composite plans (cleansing and tidying chains), batch jobs that write their
results, and one query function per named report."""
