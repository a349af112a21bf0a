"""Run ``python -m flightlake --help`` for the command-line jobs."""

from flightlake.cli import main

if __name__ == "__main__":
    main()
