"""``python -m churnlake``: see churnlake.cli."""

from churnlake.cli import main

main()
