from riskloom.cli import main
from riskloom.llm import jobs

main(modules=[jobs])
