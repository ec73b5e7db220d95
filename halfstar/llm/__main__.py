"""Run a corpus job from the command line: ``python -m halfstar.llm <job> --data-dir ...``."""

from halfstar import cli, llm
from halfstar.llm import jobs

if __name__ == "__main__":
    cli.main(modules=[jobs], package=llm)
