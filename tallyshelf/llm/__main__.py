from tallyshelf.llm.cli import main

main()
