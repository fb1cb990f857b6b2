"""``python -m panelkit``: run a job from the command line."""

from panelkit.cli import main

main()
