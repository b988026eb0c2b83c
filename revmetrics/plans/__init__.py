"""The revenue jobs: one function per report, each returning a lazy DataFrame."""
