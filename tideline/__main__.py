from tideline.cli import main

main()
