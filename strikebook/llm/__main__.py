from strikebook.llm.cli import main

main()
