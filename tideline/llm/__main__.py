from tideline.cli import main
from tideline.llm import queries

main(modules=[queries])
