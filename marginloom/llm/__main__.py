from marginloom.llm.cli import main

main()
